"""Batch jobs that load, audit and rewrite the archive."""

from pyspark.sql import DataFrame, SparkSession

from undertone.operators import archive_upkeep
from undertone.plans.inputs import JobInputs
from undertone.sources import archive, topics
from undertone.sources.backfill import slice_number_expr
from undertone.sources.tables import read_table
from undertone.sources.workspace import create_scratch_folder, save

REPLAY_TOPIC = "posts.replay"


def archive_import(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Load legacy CSV files into a typed table, quarantining malformed records and unrecognized files."""
    folder = keep or create_scratch_folder(spark, "import")
    legacy_files = read_table(spark, data_dir, "archive_files", spread=True)
    return archive_upkeep.import_files(
        legacy_files, f"{folder}/posts", f"{folder}/quarantine"
    )


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each legacy file's record count and whether it is unreadable, unrecognized or malformed."""
    return archive_upkeep.audit_files(
        read_table(spark, data_dir, "archive_files", spread=True)
    )


def archive_csv_export(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Append the scored posts to one CSV folder in two batches, oldest first, and read it back."""
    posts = read_table(spark, data_dir, "scored_posts", spread=True)
    folder = keep or create_scratch_folder(spark, "export")
    slice_expr = slice_number_expr(posts, "file_id", 2)
    for slice_number in range(2):
        archive.append_csv(posts.filter(f"{slice_expr} = {slice_number}"), folder)
    return archive.read_archive(spark, folder)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Kafka records that publishing the archive would send (dry run), with hex keys and values."""
    records = archive_upkeep.to_kafka_records(
        read_table(spark, data_dir, "scored_posts"), REPLAY_TOPIC
    )
    return records.selectExpr("topic", "hex(key) AS key_hex", "hex(value) AS value_hex")


def archive_to_messages(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Republish archived posts for reprocessing by the scoring job, and read the messages back."""
    sink = topics.TopicSink(folder=keep or create_scratch_folder(spark, "outbox"))
    archive_upkeep.republish_posts(
        read_table(spark, data_dir, "scored_posts"), sink, REPLAY_TOPIC
    )
    return topics.read_published(spark, sink.folder).select("key_text", "value_text")


def archive_replayed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files written by replayed batches, which inflate the counts."""
    return archive_upkeep.replayed_files(read_table(spark, data_dir, "scored_posts"))


def replay_adjusted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much full and partial batch replays inflate each five-minute count."""
    return archive_upkeep.deduplicated_counts(
        read_table(spark, data_dir, "scored_posts")
    )


def archive_compaction(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Compact the archive's small files into a table partitioned by day, excluding replayed files."""
    posts = read_table(spark, data_dir, "scored_posts")
    table = archive_upkeep.compacted_table(
        spark, keep or create_scratch_folder(spark, "compacted")
    )
    archive_upkeep.compact(posts, table)
    return table.read().select("post_day", *posts.columns)


def archive_rescore(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Write a copy of the archive rescored with the current word lists, and flag changed labels."""
    inputs = JobInputs(spark, data_dir)
    rescored = archive_upkeep.rescore_posts(inputs.table("scored_posts"), inputs.lists)
    saved = save(rescored, f"{keep or create_scratch_folder(spark, 'rescored')}/posts")
    return saved.select(
        "file_id", "cleaned_text", "stamped_at", "old_polarity", "polarity", "changed"
    )


def archive_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's size and the gap since the previous batch, to detect outages and backlogs."""
    return archive_upkeep.profile_batches(read_table(spark, data_dir, "scored_posts"))
