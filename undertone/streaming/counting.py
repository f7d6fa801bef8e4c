"""Streaming jobs that maintain counts per label and window.

Unless noted otherwise, jobs have no watermark, so arbitrarily late posts are counted. State then grows
over time, by 288 windows per label per day, but not with message volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from undertone.functions.posts import SENTIMENT_AGGS, POSITION_COLUMNS
from undertone.functions.sql import named
from undertone.functions.times import (
    COUNT_WINDOW,
    DAY,
    MINUTE,
    period_index,
    period_start,
    utc_date,
)
from undertone.operators.counts import to_chart_bars, window_counts
from undertone.operators.delivery import TOPIC_PARTITION_KEYS, with_lateness
from undertone.sources import archive, files
from undertone.sources.sinks import (
    MANIFEST,
    MicroBatch,
    BatchLog,
    PartitionedTable,
    commit_parquet,
)
from undertone.sources.workspace import materialize
from undertone.streaming.schedule import Schedule, await_all

COUNTS_SCHEMA = (
    "window_start timestamp, window_end timestamp, polarity string, n bigint"
)
COUNTS_KEY = ("window_start", "polarity")
FEED_SCHEMA = "batch_day date, polarity string, n bigint"
SLIDING_SCHEMA = (
    "topic string, window_start timestamp, window_end timestamp, n_posts bigint, n_negative bigint, "
    "mean_compound double"
)
SLIDING_KEY = ("topic", "window_start")
# Approximate limit on the rejected archive data each task holds in memory during pre-aggregation.
MAX_HELD_REJECT_BYTES = 4 << 20
# Watermarks start at the Unix epoch. This whole-day offset shifts every timestamp since year 1 past the epoch.
_EPOCH_SHIFT = 720_000 * DAY
_PARTIAL_COUNTS_SCHEMA = f"{archive.REJECTS_SCHEMA}, polarity string, stamped_at timestamp, written_at timestamp, _tally bigint"


def start_counting(
    archived_posts: DataFrame,
    totals: BatchLog,
    schedule: Schedule,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Start the counting job, which logs the updated total for each changed label and window after every batch.

    ``forget_after`` sets a watermark delay, such as "7 days". Older windows stop updating and are evicted from state.
    The input can be individual posts or the partial counts from ``start_preaggregation``.
    """
    posts = (
        archived_posts.withWatermark("stamped_at", forget_after)
        if forget_after
        else archived_posts
    )
    count_expr = "sum(_tally)" if "_tally" in posts.columns else "count(*)"
    return schedule.named("counting").on_changes(
        window_counts(posts, "stamped_at", count=count_expr), totals.append
    )


def start_rejects_log(
    records_df: DataFrame, table: str, schedule: Schedule
) -> StreamingQuery:
    """Append rejected files and records to ``table``, running alongside the counting job with this schedule."""
    return _derive_schedule(schedule, "rejects").append_to(
        archive.rejects(records_df), table
    )


def start_preaggregation(
    records_df: DataFrame, schedule: Schedule
) -> tuple[StreamingQuery, DataFrame]:
    """Pre-aggregate an archive so that this schedule's counting job and rejects log do not each have to parse it.

    Return the query and a stream for both jobs to read in place of ``records_df``. For each batch, the stream has all
    rejects and one partial count of valid posts per label and window. It is stored under the checkpoint with a
    manifest, so readers avoid listing old files. Without a trigger interval, this blocks until the backlog is done.
    """
    spark = records_df.sparkSession
    table = f"{schedule.checkpoint}/tallies"
    files.make_folder(spark, f"{table}/{MANIFEST}")
    query = _derive_schedule(schedule, "tallying").on_rows(
        records_df.drop("cleaned_text", "raw_text"),
        lambda df, batch: commit_parquet(_preaggregate_records(df), table, batch),
    )
    if not schedule.every:
        await_all(query)
    return query, spark.readStream.schema(_PARTIAL_COUNTS_SCHEMA).parquet(table)


def checkpoint_uses_archive_source(spark: SparkSession, schedule: Schedule) -> bool:
    """Return whether a counting checkpoint uses the archive directly. Spark cannot resume it with another source."""
    entries = files.list_matching(spark, schedule.checkpoint)
    return "tallies" not in entries and ("offsets" in entries or "rejects" in entries)


def _preaggregate_records(records_df: DataFrame) -> DataFrame:
    """Return a batch's partial counts and all of its rejected records.

    Each reject forms its own group in the aggregation. To bound memory use, a task that exceeds the size limit
    only counts its remaining rejects. In that case, the batch's rejects are read in a second scan.
    """
    indexed_df = records_df.selectExpr(
        "*", "if(problem IS NULL, NULL, monotonically_increasing_id()) AS reject_no"
    )
    # The lower 33 bits of monotonically_increasing_id() are a per-partition counter.
    within_limit = f"(pmod(reject_no, {1 << 33}) + 1) * octet_length(file_id || content) <= {MAX_HELD_REJECT_BYTES}"
    keyed_df = indexed_df.selectExpr(
        "problem",
        "written_at",
        *(
            f"if(problem IS NULL, {name}, NULL) AS {name}"
            for name in ("polarity", "stamped_at")
        ),
        *(
            f"if({within_limit}, {name}, NULL) AS {name}"
            for name in ("reject_no", "file_id", "content")
        ),
    )
    window_cols = named(window_no=period_index("stamped_at", COUNT_WINDOW))
    aggregated_df = keyed_df.groupBy(
        *window_cols, "polarity", "problem", "reject_no", "file_id", "content"
    ).agg(
        *named(
            stamped_at="max(stamped_at)",
            written_at="max(written_at)",
            _tally="count(*)",
        )
    )
    counts_df = materialize(aggregated_df.drop("window_no", "reject_no"))
    if not counts_df.filter("problem IS NOT NULL AND file_id IS NULL").take(1):
        return counts_df
    return counts_df.filter("problem IS NULL").unionByName(
        archive.rejects(records_df), allowMissingColumns=True
    )


def _derive_schedule(schedule: Schedule, part: str) -> Schedule:
    return Schedule(
        f"{schedule.checkpoint}/{part}",
        schedule.every,
        f"{schedule.name or 'counting'}-{part}",
    )


def start_chart_feed(
    archived_posts: DataFrame, feed: BatchLog, schedule: Schedule
) -> StreamingQuery:
    """After each batch, publish a chart bar for every updated group, dated by the group's latest file."""
    totals_df = archived_posts.groupBy(
        window("stamped_at", f"{COUNT_WINDOW} seconds"), "polarity"
    ).agg(*named(n="count(*)", batch_day=utc_date("max(written_at)")))
    return schedule.named("chart-feed").on_changes(
        to_chart_bars(totals_df, "batch_day"), feed.append
    )


def counts_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return a table with one row per label and window, partitioned by day."""
    return PartitionedTable(spark, folder, f"{COUNTS_SCHEMA}, day date", "day")


def start_counts_upsert(
    archived_posts: DataFrame, table: PartitionedTable, schedule: Schedule
) -> StreamingQuery:
    """Upsert window counts into ``table``. Totals are overwritten, not incremented, so batch replays are idempotent."""
    totals_df = window_counts(archived_posts, "stamped_at").selectExpr(
        "*", f"{utc_date('window_start')} AS day"
    )
    return schedule.named("counts-table").on_changes(
        totals_df, lambda df, _batch: table.upsert(df, COUNTS_KEY)
    )


def start_closed_windows(
    posts: DataFrame, table: str, schedule: Schedule, delay: str = "10 minutes"
) -> StreamingQuery:
    """Append a window's counts and evict its state once the latest event time is ``delay`` past its end.

    Late messages for a closed window are dropped. Use ``LateMessageSplitter`` for feeds with late data.
    """
    watermarked_df = posts.selectExpr(
        _shift_timestamp_expr("msg_time", _EPOCH_SHIFT), "polarity"
    ).withWatermark("msg_time", delay)
    bound_exprs = [
        _shift_timestamp_expr(bound, -_EPOCH_SHIFT)
        for bound in ("window_start", "window_end")
    ]
    counts_df = window_counts(watermarked_df, "msg_time").selectExpr(
        *bound_exprs, "polarity", "n"
    )
    return schedule.named("closed-windows").append_to(counts_df, table)


def _shift_timestamp_expr(time: str, seconds: int) -> str:
    return f"timestamp_micros(unix_micros({time}) + {seconds * 1_000_000}L) AS {time}"


def start_sliding_sentiment(
    posts: DataFrame, window_log: BatchLog, schedule: Schedule
) -> StreamingQuery:
    """After each batch, log per-topic sentiment for the updated one-hour windows, which slide every 5 minutes."""
    windows_df = posts.groupBy("topic", window("msg_time", "1 hour", "5 minutes")).agg(
        *named(**SENTIMENT_AGGS)
    )
    flat_df = windows_df.selectExpr(
        "topic",
        "window.start AS window_start",
        "window.end AS window_end",
        *SENTIMENT_AGGS,
    )
    return schedule.named("sliding-sentiment").on_changes(flat_df, window_log.append)


class LateMessageSplitter:
    """Counts on-time and late messages separately, and writes the late ones to a side table.

    Lateness is measured against earlier offsets in the same topic partition. A watermark cannot do this:
    it is global across partitions, advances only between batches, and drops late rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, allowance_seconds: int = 10 * MINUTE
    ):
        self._allowance_micros = allowance_seconds * 1_000_000
        self._clocks = BatchLog(
            spark,
            f"{folder}/clocks",
            "topic string, partition_id bigint, clock timestamp",
        )
        self._increments = BatchLog(
            spark,
            f"{folder}/counts",
            "window_start timestamp, polarity string, n_on_time bigint, n_late bigint",
        )
        self.late_posts = BatchLog(
            spark,
            f"{folder}/late",
            "topic string, partition_id bigint, msg_offset bigint, msg_time timestamp, raw_text string, "
            "polarity string",
        )

    def start(self, posts: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the query on labelled messages, which must arrive in offset order within each topic partition."""
        projected_df = posts.select(
            *POSITION_COLUMNS, "msg_time", "raw_text", "polarity"
        )
        return schedule.named("late-split").on_rows(projected_df, self._split)

    def _split(self, posts: DataFrame, batch: MicroBatch) -> None:
        posts = materialize(posts)
        # Carry over each partition's max event time from earlier batches as a sentinel row before its first offset.
        sentinels_df = self._clocks.before(batch).selectExpr(
            *TOPIC_PARTITION_KEYS, "clock AS msg_time", f"{-(2**63)}L AS msg_offset"
        )
        timeline_df = posts.unionByName(sentinels_df, allowMissingColumns=True)
        late_df = with_lateness(timeline_df).filter(
            f"lateness_micros > {self._allowance_micros}"
        )
        stored_late_df = self.late_posts.append(late_df.drop("lateness_micros"), batch)
        counts_df = (
            posts.selectExpr("msg_time", "polarity", "1 AS on_time", "0 AS late")
            .unionByName(
                stored_late_df.selectExpr(
                    "msg_time", "polarity", "-1 AS on_time", "1 AS late"
                )
            )
            .groupBy(
                *named(window_start=period_start("msg_time", COUNT_WINDOW)), "polarity"
            )
            .agg(*named(n_on_time="sum(on_time)", n_late="sum(late)"))
        )
        self._increments.append(counts_df, batch)
        self._clocks.append(
            timeline_df.groupBy(*TOPIC_PARTITION_KEYS).agg(
                *named(clock="max(msg_time)")
            ),
            batch,
        )

    def counts(self) -> DataFrame:
        """Return cumulative on-time and late message counts per window and label."""
        total_aggs = named(n_on_time="sum(n_on_time)", n_late="sum(n_late)")
        return self._increments.read().groupBy(*COUNTS_KEY).agg(*total_aggs)
