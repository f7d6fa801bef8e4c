"""Archive maintenance: import and audit legacy files, detect replays, compact, rescore and republish."""

from pyspark.sql import DataFrame, SparkSession

from undertone.functions.posts import digest
from undertone.functions.sql import named, string_literal
from undertone.functions.times import (
    COUNT_WINDOW,
    period_index,
    period_start,
    utc_date,
    format_utc,
)
from undertone.operators.scoring import label_stored_text
from undertone.operators.sequences import with_running_aggregates
from undertone.operators.word_lists import WordLists
from undertone.sources import archive
from undertone.sources.legacy_archive import POST_COLUMNS, has_header, split_records
from undertone.sources.sinks import PartitionedTable
from undertone.sources.tables import SCHEMAS
from undertone.sources.topics import TopicSink, encode_records
from undertone.sources.workspace import materialize, save

_ROW_DIGEST = digest(
    "cleaned_text", "raw_text", "string(unix_micros(stamped_at))", "polarity"
)
_FILE_PROBLEM = f"""CASE
    WHEN csv_text IS NULL THEN 'unreadable'
    WHEN csv_text = '' THEN 'empty'
    WHEN NOT {has_header()} THEN 'wrong_header'
END"""


def import_files(archive_files: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write the valid records from legacy files to a typed table and return it.

    Invalid records and rejected files are written to ``quarantine`` as ``file_id, problem, content``.
    """
    records = materialize(
        split_records(archive_files.select("file_id", "csv_text")).selectExpr(
            "file_id", *POST_COLUMNS, "is_good", "if(is_good, NULL, record) AS content"
        )
    )
    invalid_records = records.filter("NOT is_good").selectExpr(
        "file_id", "'bad_record' AS problem", "content"
    )
    checked_files = archive_files.selectExpr(
        "file_id", f"{_FILE_PROBLEM} AS problem", "csv_text AS content"
    )
    invalid_records.unionByName(
        checked_files.filter("problem IS NOT NULL")
    ).write.parquet(quarantine)
    return save(records.filter("is_good").select("file_id", *POST_COLUMNS), table)


def import_folder(
    spark: SparkSession, folder: str, table: str, quarantine: str
) -> DataFrame:
    """Like ``import_files``, but read files of any size under ``folder`` and use their paths as ``file_id``."""
    records = materialize(archive.read_records(spark, folder))
    archive.rejects(records).write.parquet(quarantine)
    return save(
        archive.filter_valid_posts(records).select("file_id", *POST_COLUMNS), table
    )


def audit_files(archive_files: DataFrame) -> DataFrame:
    """Return each legacy file's status, valid and invalid record counts, and latest valid record timestamp."""
    record_stats = (
        split_records(archive_files.select("file_id", "csv_text"))
        .groupBy("file_id")
        .agg(
            *named(
                n_good="count_if(is_good)",
                n_bad="count_if(NOT is_good)",
                last_stamp="max(stamped_at) FILTER (WHERE is_good)",
            )
        )
    )
    checked_files = archive_files.selectExpr("file_id", f"{_FILE_PROBLEM} AS problem")
    status_expr = "CASE WHEN n_bad > 0 THEN 'damaged' WHEN n_good = 0 THEN 'no_records' ELSE 'ok' END"
    return (
        checked_files.join(record_stats, "file_id", "left")
        .fillna(0, ["n_good", "n_bad"])
        .selectExpr(
            "file_id",
            f"coalesce(problem, {status_expr}) AS status",
            "n_good",
            "n_bad",
            "last_stamp",
        )
    )


def replayed_files(posts: DataFrame) -> DataFrame:
    """Return ``file_id, original_file_id, n_rows`` for each file whose rows exactly duplicate an earlier file's.

    A file's fingerprint is the sum of its rows' SHA-256 digests. The sum is order-independent, counts duplicate rows
    and is partially aggregated before the shuffle, so very large or frequently duplicated files do not cause skew.
    """
    digest_sums = {
        f"sum_{part}": f"sum(decimal(conv(substr(digest, {1 + 8 * part}, 8), 16, 10)))"
        for part in range(6)
    }
    key_columns = ["n_rows", *digest_sums]
    fingerprints = materialize(
        posts.selectExpr("file_id", f"{_ROW_DIGEST} AS digest")
        .groupBy("file_id")
        .agg(*named(n_rows="count(*)", **digest_sums))
    )
    originals = fingerprints.groupBy(*key_columns).agg(
        *named(original_file_id="min(file_id)", n_files="count(*)")
    )
    duplicates = fingerprints.join(
        materialize(originals.filter("n_files > 1")), key_columns
    )
    return duplicates.filter("file_id > original_file_id").select(
        "file_id", "original_file_id", "n_rows"
    )


def deduplicated_counts(posts: DataFrame) -> DataFrame:
    """Count posts per window and label, before and after deduplicating full and partial replays.

    A replay duplicates rows, including their processing time, in a new file, so each row's deduplicated count is its
    maximum count in any one file. This is a lower bound: it also merges identical posts from a multi-file batch.
    """
    window = named(window_start=period_start("stamped_at", COUNT_WINDOW))
    return (
        posts.filter("stamped_at IS NOT NULL")
        .groupBy(
            *window, "polarity", *named(content=f"unhex({_ROW_DIGEST})"), "file_id"
        )
        .count()
        .groupBy("window_start", "polarity", "content")
        .agg(*named(stored="sum(count)", once="max(count)"))
        .groupBy("window_start", "polarity")
        .agg(*named(n_stored="sum(stored)", n_without_replays="sum(once)"))
    )


def compacted_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the compacted archive table, partitioned by day."""
    return PartitionedTable(
        spark, folder, f"{SCHEMAS['scored_posts']}, post_day date", "post_day"
    )


def compact(posts: DataFrame, table: PartitionedTable) -> None:
    """Rewrite the archive without replayed files, overwriting the daily partitions present in ``posts``.

    Raises an error before modifying the table if the retained and dropped row counts do not add up to the input
    count. The retained count is checked before writing and again against the written files.
    """
    replays = materialize(replayed_files(posts))
    retained_files = (
        posts.groupBy("file_id")
        .agg(*named(n_rows="count(*)"))
        .join(replays, "file_id", "left_anti")
    )
    n_retained, n_dropped = (
        df.selectExpr("coalesce(sum(n_rows), 0)").first()[0]
        for df in (retained_files, replays)
    )
    n_read = posts.count()
    if n_retained + n_dropped != n_read:
        raise RuntimeError(
            f"compaction read {n_read} rows, but would keep {n_retained} and drop {n_dropped}"
        )
    dated_posts = posts.selectExpr("*", f"{utc_date('stamped_at')} AS post_day")
    table.merge(
        dated_posts,
        lambda _existing: dated_posts.join(replays, "file_id", "left_anti"),
        n_rows=n_read - n_dropped,
    )


def rescore_posts(posts: DataFrame, lists: WordLists) -> DataFrame:
    """Rescore archived posts, keeping the stored label as ``old_polarity`` and flagging differences in ``changed``."""
    relabelled = label_stored_text(
        posts.withColumnRenamed("polarity", "old_polarity"), lists
    )
    return relabelled.selectExpr(
        "*", "polarity IS DISTINCT FROM old_polarity AS changed"
    )


def to_kafka_records(posts: DataFrame, topic: str) -> DataFrame:
    """Encode posts with non-null text as Kafka records, with the UTC timestamp as key and the raw text as value."""
    posts_with_text = posts.filter("raw_text IS NOT NULL")
    return encode_records(
        posts_with_text, string_literal(topic), format_utc("stamped_at"), "raw_text"
    )


def republish_posts(posts: DataFrame, sink: TopicSink, topic: str) -> None:
    """Publish archived posts to a topic for reprocessing by the scoring job."""
    sink.publish(to_kafka_records(posts, topic))


def profile_batches(posts: DataFrame) -> DataFrame:
    """Per processing time, return row and file counts, the gap since the previous batch and its share of window rows."""
    batches = (
        posts.filter("stamped_at IS NOT NULL")
        .groupBy("stamped_at")
        .agg(*named(n_rows="count(*)", n_files="count(DISTINCT file_id)"))
        .selectExpr("*", f"{period_index('stamped_at', COUNT_WINDOW)} AS slot")
    )
    return with_running_aggregates(
        batches, [], ["stamped_at"], {"previous": ("max", "stamped_at")}, "slot"
    ).selectExpr(
        "stamped_at",
        "n_rows",
        "n_files",
        "(unix_micros(stamped_at) - unix_micros(previous)) / 1e6 AS gap_seconds",
        "n_rows / sum(n_rows) OVER (PARTITION BY slot) AS window_share",
    )
