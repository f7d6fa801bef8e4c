"""Schemas and readers for a data folder's Parquet tables, each stored as the file or folder ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from undertone.sources import files

SCHEMAS = {
    "messages": (
        "topic string, partition_id bigint, msg_offset bigint, msg_key binary, msg_value binary, "
        "msg_time timestamp, time_type int"
    ),
    "scored_posts": (
        "file_id bigint, cleaned_text string, raw_text string, stamped_at timestamp, polarity string"
    ),
    "archive_files": "file_id bigint, written_at timestamp, csv_text string",
    "ratings": (
        "topic string, partition_id bigint, msg_offset bigint, rater_id bigint, rating string, "
        "rated_at timestamp"
    ),
    "comments": "comment_id bigint, body string",
    "documents": "doc_id bigint, text string",
    "stop_words": "word string",
    "lexicon": "line_no bigint, word string, valence double",
    "lexicon_edits": "edit_id bigint, word string, edited_at timestamp, valence double",
    "boosters": "word string, boost double",
    "negators": "word string",
    "idioms": "phrase string, valence double",
    "nouns": "word string",
    "irregulars": "form string, lemma string",
}

# Spark's default minimum input split size.
_SMALLEST_SPLIT_BYTES = 4 << 20
# Parquet row groups cannot be split, and tables with long text columns have large ones.
_ROW_GROUP_BYTES = {"documents": 128 << 20, "archive_files": 128 << 20}
# Maximum bytes read from a table per micro-batch.
_BATCH_BYTES = 1 << 40


def _repartition_if_small(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Repartition a table that is too small to give every core an input split. Larger tables are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    split_bytes = _ROW_GROUP_BYTES.get(name, _SMALLEST_SPLIT_BYTES)
    is_small = (
        files.size(df.sparkSession, f"{folder}/{name}.parquet")
        < parallelism * split_bytes
    )
    return df.repartition(parallelism) if is_small else df


def read_table(
    spark: SparkSession, folder: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema. Set ``spread`` to repartition a small table before heavy per-row work."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
    return _repartition_if_small(df, folder, name) if spread else df


def stream_table(
    spark: SparkSession, folder: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table as a stream of its existing files and any files added later."""
    # Streaming a single file requires a glob, while partition discovery on a folder requires a plain path.
    is_file = files.is_file(spark, f"{folder}/{name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", _BATCH_BYTES
    )
    df = reader.parquet(
        f"{folder}/{{{name}}}.parquet" if is_file else f"{folder}/{name}.parquet"
    )
    return _repartition_if_small(df, folder, name) if spread else df
