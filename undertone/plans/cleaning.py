"""Jobs that run each text preprocessing stage over all messages, for inspection or downstream use."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from undertone.functions import text
from undertone.functions.posts import POSITION_COLUMNS
from undertone.operators import preprocess
from undertone.plans.inputs import JobInputs
from undertone.sources.tables import read_table

_CLEANING_STEPS = (
    text.fold_ascii,
    text.strip_mentions,
    text.strip_urls,
    text.keep_letters,
    text.drop_short_words,
    text.squeeze_spaces,
)


def _read_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return preprocess.decode(read_table(spark, data_dir, "messages", spread=True))


def _clean_through_step(
    last_step: Callable[[Column], Column], spark: SparkSession, data_dir: str
) -> DataFrame:
    text_col = "raw_text"
    for step in _CLEANING_STEPS[: _CLEANING_STEPS.index(last_step) + 1]:
        text_col = step(text_col)
    return _read_decoded_messages(spark, data_dir).select(
        *POSITION_COLUMNS, text_col.alias("text")
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's key and value as text. Invalid bytes are replaced so they cannot fail a job."""
    return preprocess.decode(read_table(spark, data_dir, "messages")).select(
        *POSITION_COLUMNS, "key_text", "raw_text"
    )


def fold_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean posts through step 1: normalize to lowercase ASCII."""
    return _clean_through_step(text.fold_ascii, spark, data_dir)


def strip_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean posts through step 2: remove mentions."""
    return _clean_through_step(text.strip_mentions, spark, data_dir)


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean posts through step 3: remove URLs."""
    return _clean_through_step(text.strip_urls, spark, data_dir)


def keep_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean posts through step 4: keep only letters and spaces."""
    return _clean_through_step(text.keep_letters, spark, data_dir)


def drop_short_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean posts through step 5: remove one- and two-letter words."""
    return _clean_through_step(text.drop_short_words, spark, data_dir)


def squeeze_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean posts through step 6, the final step: collapse and trim spaces."""
    return _clean_through_step(text.squeeze_spaces, spark, data_dir)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each post to plain text, retaining stop words."""
    return _read_decoded_messages(spark, data_dir).select(
        *POSITION_COLUMNS, text.clean_text("raw_text").alias("plain_text")
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word of each normalized post, including stop words."""
    tokenized = _read_decoded_messages(spark, data_dir).withColumn(
        "words", text.tokenize(text.clean_text("raw_text"))
    )
    return tokenized.selectExpr(
        *POSITION_COLUMNS, "posexplode_outer(words) AS (word_no, word)"
    ).filter("word IS NOT NULL")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per non-stop word, with positions assigned after stop word removal."""
    posts = JobInputs(spark, data_dir).cleaned_messages()
    return posts.selectExpr(
        *POSITION_COLUMNS, "posexplode_outer(words) AS (word_no, word)"
    ).filter("word IS NOT NULL")


def join_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's cleaned text and word count after stop word removal."""
    posts = JobInputs(spark, data_dir).cleaned_messages()
    return posts.selectExpr(
        *POSITION_COLUMNS, "cleaned_text", "array_size(words) AS n_words"
    )


def stamp_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp each post with its event time so that backfills are reproducible."""
    posts = preprocess.decode(read_table(spark, data_dir, "messages"))
    return preprocess.with_timestamp(posts, "msg_time").select(
        *POSITION_COLUMNS, "raw_text", "stamped_at"
    )


def preprocess_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess each message for scoring, returning its cleaned text, raw text and timestamp."""
    inputs = JobInputs(spark, data_dir)
    posts = preprocess.preprocess(inputs.messages(), inputs.lists, "msg_time")
    return posts.select(*POSITION_COLUMNS, "cleaned_text", "raw_text", "stamped_at")


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token of each cleaned post, with its position."""
    return preprocess.explode_tokens(
        JobInputs(spark, data_dir).cleaned_messages(), *POSITION_COLUMNS
    )


def lemma_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word in the corpus with its noun lemma and frequency."""
    inputs = JobInputs(spark, data_dir)
    return preprocess.count_lemmas(inputs.cleaned_messages(), inputs.lists)


def lemmatize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each cleaned post into the form used for scoring."""
    inputs = JobInputs(spark, data_dir)
    posts = preprocess.lemmatize(inputs.cleaned_messages(), inputs.lists)
    return posts.selectExpr(
        *POSITION_COLUMNS, "array_join(lemmas, ' ') AS lemma_text", "n_changed"
    )
