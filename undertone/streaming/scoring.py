"""Streaming jobs that label messages and write them to downstream sinks."""

from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pandas_udf
from pyspark.sql.streaming import StreamingQuery

from undertone.functions.posts import POSITION_COLUMNS, digest
from undertone.functions.sql import with_column_computed_once
from undertone.models.classifier import load_scorer
from undertone.operators.lexicon_edits import get_edits_version, scorer_as_of
from undertone.operators.preprocess import clean_texts, decode, with_timestamp
from undertone.operators.scorers import Scorer, lexicon_scorer, preview
from undertone.operators.scoring import label_messages
from undertone.operators.word_lists import WordLists
from undertone.sources import archive
from undertone.sources.sinks import MicroBatch, BatchLog
from undertone.sources.topics import TopicSink, encode_records
from undertone.streaming.schedule import Schedule

SCORES_SCHEMA = "topic string, partition_id bigint, msg_offset bigint, compound double, polarity string"
PREDICTIONS_SCHEMA = "topic string, partition_id bigint, msg_offset bigint, cleaned_text string, p_positive double, polarity string"
DISTINCT_POSTS_SCHEMA = "topic string, key_text string, raw_text string, msg_time timestamp, polarity string"


def show(rows: DataFrame) -> None:
    """Print rows to standard output."""
    rows.show()


def start_scoring(
    messages: DataFrame,
    lists: WordLists,
    folder: str,
    schedule: Schedule,
    *,
    scorer: Scorer | None = None,
    time: str | None = None,
    keep_position: bool = False,
    on_preview: Callable[[DataFrame], object] | None = show,
) -> StreamingQuery:
    """Start the scoring job, which cleans and labels each batch and appends it to the archive in ``folder``.

    Timestamps use the batch's processing time, unless ``time`` names a column. Empty batches write nothing, and
    already archived batches are not reprocessed. ``on_preview`` receives up to five rows of each archived batch.
    """
    spark = messages.sparkSession
    scorer = scorer or lexicon_scorer(lists)
    extra_fields = (
        [messages.schema[name] for name in POSITION_COLUMNS] if keep_position else []
    )
    archive.create(spark, folder)

    def archive_batch(batch_messages: DataFrame, batch: MicroBatch) -> None:
        archived_batch = archive.find_batch(spark, folder, batch)
        # take() stops at the first non-empty partition, whereas isEmpty() opens every partition.
        if not archived_batch and batch_messages.select(lit(1)).take(1):
            labelled = scorer(clean_texts(decode(batch_messages), lists))
            archived_batch = archive.append_batch(
                labelled, folder, batch, [field.name for field in extra_fields]
            )
        if archived_batch and on_preview:
            on_preview(
                preview(archive.read_archive(spark, archived_batch, extra_fields))
            )

    return schedule.named("scoring").on_rows(
        with_timestamp(messages, time), archive_batch
    )


def start_scoring_with_edits(
    messages: DataFrame,
    lists: WordLists,
    read_edits: Callable[[], DataFrame],
    scores: BatchLog,
    schedule: Schedule,
) -> StreamingQuery:
    """Score each message using the lexicon as of its event time.

    ``read_edits`` is called for every batch, so new edits take effect without a restart. The lookup tables are
    cached and rebuilt only when the edits change.
    """

    @lru_cache(maxsize=1)
    def get_scorer(_version: tuple) -> Scorer:
        return scorer_as_of(lists, read_edits())

    def score_batch(batch_messages: DataFrame, batch: MicroBatch) -> None:
        labelled = get_scorer(get_edits_version(read_edits()))(
            clean_texts(decode(batch_messages), lists)
        )
        scores.append(labelled.select(*POSITION_COLUMNS, "compound", "polarity"), batch)

    return schedule.named("scoring-with-edits").on_rows(messages, score_batch)


def start_model_scoring(
    messages: DataFrame,
    lists: WordLists,
    model_path: str,
    predictions: BatchLog,
    schedule: Schedule,
) -> StreamingQuery:
    """Log each message's probability of being Positive, using the classifier saved at ``model_path``."""
    scorer = load_scorer(messages.sparkSession, model_path)

    def score_batch(batch_messages: DataFrame, batch: MicroBatch) -> None:
        scored = scorer(clean_texts(decode(batch_messages), lists))
        predictions.append(
            scored.select(*POSITION_COLUMNS, "cleaned_text", "p_positive", "polarity"),
            batch,
        )

    return schedule.named("model-scoring").on_rows(messages, score_batch)


def start_publishing(
    posts: DataFrame, sink: TopicSink, schedule: Schedule
) -> StreamingQuery:
    """Publish each labelled post to ``<topic>.positive`` or ``<topic>.negative``.

    Delivery is at-least-once, so records are keyed by source topic, partition and offset for consumers to deduplicate.
    """
    records = encode_records(
        posts,
        "topic || '.' || lower(polarity)",
        f"concat_ws(':', {', '.join(POSITION_COLUMNS)})",
        "raw_text",
    )
    return schedule.named("publishing").publish_to(records, sink)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by topic, key, value and timestamp, regardless of how late duplicates arrive.

    State holds a SHA-256 hash per post, never its text. No watermark is set, as it would let late duplicates through.
    """

    def is_first_in_arrow_batch(fingerprints: pd.Series) -> pd.Series:
        return ~fingerprints.duplicated()

    digest_expr = digest(
        "topic", "msg_key", "msg_value", "string(unix_micros(msg_time))"
    )
    # Streaming deduplication has no map-side combine, so a retry storm would be shuffled to a single task.
    # Deduplicate within each Arrow batch first to limit that skew.
    locally_deduplicated = with_column_computed_once(
        messages, "_fingerprint", f"unhex({digest_expr})"
    ).where(
        pandas_udf(is_first_in_arrow_batch, "boolean").asNondeterministic()(
            "_fingerprint"
        )
    )
    return locally_deduplicated.dropDuplicates(["_fingerprint"]).drop("_fingerprint")


def start_deduplicated_scoring(
    messages: DataFrame, lists: WordLists, table: str, schedule: Schedule
) -> StreamingQuery:
    """Label each post and append it to ``table`` exactly once, even if the producer sent duplicates."""
    posts = label_messages(
        deduplicate_messages(
            messages.select("topic", "msg_key", "msg_value", "msg_time")
        ),
        lists,
    )
    output = posts.select("topic", "key_text", "raw_text", "msg_time", "polarity")
    return schedule.named("deduplicated-scoring").append_to(
        output, table, large_state=True
    )
