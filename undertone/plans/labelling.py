"""Batch jobs that score and label whole tables."""

from pyspark.sql import DataFrame, SparkSession

from undertone.functions.posts import POSITION_COLUMNS
from undertone.operators import (
    counts,
    label_store,
    lexicon_edits,
    raw_scoring,
    scorers,
    scoring,
    spelling,
)
from undertone.operators.preprocess import decode
from undertone.plans.inputs import JobInputs
from undertone.sources.backfill import compute_slice_boundaries
from undertone.sources.tables import read_table
from undertone.sources.workspace import create_scratch_folder, create_run_folder, save

_SCORE_COLUMNS = ("neg", "neu", "pos", "compound")


def label_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with its raw and cleaned text, compound score and label."""
    posts = JobInputs(spark, data_dir).labelled_messages()
    return posts.select(
        *POSITION_COLUMNS,
        "msg_time",
        "raw_text",
        "cleaned_text",
        "compound",
        "polarity",
    )


def polarity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polarity label for each message."""
    return (
        JobInputs(spark, data_dir)
        .labelled_messages()
        .select(*POSITION_COLUMNS, "polarity")
    )


def preview_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the five earliest messages to spot-check the scorer."""
    inputs = JobInputs(spark, data_dir)
    earliest = scorers.preview(
        read_table(spark, data_dir, "messages"), ["msg_time", *POSITION_COLUMNS]
    )
    posts = scoring.label_messages(earliest, inputs.lists)
    return posts.select(
        *POSITION_COLUMNS, "msg_time", "raw_text", "cleaned_text", "polarity"
    )


def label_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and label each full document as a single post, regardless of language."""
    inputs = JobInputs(spark, data_dir)
    documents = scoring.label_texts(inputs.table("documents"), inputs.lists, "text")
    return documents.select("doc_id", "cleaned_text", "compound", "polarity")


def label_respelt_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each comment before and after spelling correction."""
    inputs = JobInputs(spark, data_dir)
    uncorrected = scoring.label_texts(inputs.table("comments"), inputs.lists, "body")
    comments = uncorrected.selectExpr(
        "comment_id", "body", "polarity AS typed_polarity"
    )
    corrected = spelling.apply_corrections(comments, inputs.misspellings(), "body")
    labelled = scoring.label_texts(corrected, inputs.lists, "respelt_text")
    return labelled.select(
        "comment_id",
        "cleaned_text",
        "n_respelt",
        "compound",
        "polarity",
        "typed_polarity",
    )


def word_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each opinion word's contribution to its post's score, after applying boosters, negators and idioms."""
    inputs = JobInputs(spark, data_dir)
    return scoring.with_opinions(inputs.cleaned_messages(), inputs.lists).selectExpr(
        *POSITION_COLUMNS, "inline(opinions)"
    )


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each message's compound score and its negative, neutral and positive proportions."""
    inputs = JobInputs(spark, data_dir)
    return scoring.score(inputs.cleaned_messages(), inputs.lists).select(
        *POSITION_COLUMNS, *_SCORE_COLUMNS
    )


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join separately computed scores back to the messages on the position columns."""
    posts = decode(read_table(spark, data_dir, "messages")).select(
        *POSITION_COLUMNS, "key_text", "raw_text"
    )
    return scorers.attach_scores(
        posts, sentiment_scores(spark, data_dir), POSITION_COLUMNS
    )


def raw_text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message's raw text, accounting for capitalization, punctuation, emoticons, "n't" and "but"."""
    inputs = JobInputs(spark, data_dir)
    return raw_scoring.score_raw(decode(inputs.messages()), inputs.lists).select(
        *POSITION_COLUMNS, *_SCORE_COLUMNS, "polarity"
    )


def custom_scorer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each message with a custom Python word-vote scorer instead of the built-in scorer."""
    inputs = JobInputs(spark, data_dir)
    scorer = scorers.word_vote_scorer(inputs.lists)
    return scorer(inputs.cleaned_messages()).select(
        *POSITION_COLUMNS, "cleaned_text", "polarity"
    )


def polarity_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative posts per topic and five-minute window."""
    totals = counts.window_counts(
        JobInputs(spark, data_dir).labelled_messages(),
        "msg_time",
        ["topic", "polarity"],
    )
    return totals.select("topic", "window_start", "window_end", "polarity", "n")


def polarity_chart_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the full backlog: labels and counts per five-minute window."""
    return counts.to_chart_bars(
        counts.window_counts(JobInputs(spark, data_dir).labelled_messages(), "msg_time")
    )


def incremental_label_load(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Load the backlog in three incremental runs, labelling only new messages, and summarize the stored table."""
    inputs = JobInputs(spark, data_dir)
    messages = inputs.messages()
    loader = label_store.IncrementalLoader(
        spark, keep or create_scratch_folder(spark, "labels")
    )
    for end_offset in compute_slice_boundaries(
        read_table(spark, data_dir, "messages"), "msg_offset", 3
    ):
        loader.run(messages.filter(f"msg_offset <= {end_offset}"), inputs.lists)
    loader.run(messages, inputs.lists)
    return loader.summary()


def relabel_after_edits(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Store all labels, merge the edits into the lexicon, then update and return the changed scores."""
    inputs = JobInputs(spark, data_dir)
    folder = create_run_folder(spark, keep, "relabel")
    table = label_store.get_label_table(spark, f"{folder}/labels")
    label_store.store_labels(inputs.messages(), inputs.lists, table)
    edits = read_table(spark, data_dir, "lexicon_edits")
    merged_lexicon = save(
        lexicon_edits.merge_edits(inputs.lists, edits), f"{folder}/lexicon.parquet"
    )
    return label_store.relabel(
        table, inputs.lists.replacing(lexicon=merged_lexicon), edits
    )
