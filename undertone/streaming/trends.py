"""Streaming leaderboards and alerts: negative sentiment spikes, top hashtags and frequent words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from undertone.functions.posts import HAS_VALID_LABEL, hashtags
from undertone.functions.sql import named
from undertone.functions.text import tokenize
from undertone.functions.times import (
    COUNT_WINDOW,
    HOUR,
    period_index,
    period_start,
    utc_date,
)
from undertone.operators.sequences import top_n_per_key
from undertone.sources.sinks import MicroBatch, BatchLog, PartitionedTable
from undertone.streaming.schedule import Schedule


class NegativeSpikes:
    """Detect five-minute windows where a topic's negative post count exceeds ``factor`` times the prior hour's average.

    A late post updates its own window and the baselines of the next twelve, so it can raise or retract an alert.
    The table stores every window with at least ``min_posts`` negative posts and flags alerts as ``active``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_posts: int = 3, factor: int = 3
    ):
        self._min_posts, self._factor = min_posts, factor
        schema = "topic string, window_start timestamp, n_negative bigint, baseline double, active boolean, day date"
        self.table = PartitionedTable(spark, folder, schema, "day")

    def start(self, posts: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the query on a stream of labelled posts."""
        windows_per_hour = HOUR // COUNT_WINDOW
        slot_expr = period_index("msg_time", COUNT_WINDOW)
        windows = (
            posts.filter("polarity = 'Negative'")
            .selectExpr(
                "topic",
                f"{slot_expr} AS slot",
                f"explode(sequence(0, {windows_per_hour})) AS age",
            )
            .groupBy(
                "topic",
                *named(
                    window_start=f"timestamp_seconds((slot + age) * {COUNT_WINDOW})"
                ),
            )
            .agg(*named(n_negative="count_if(age = 0)", n_before="count_if(age > 0)"))
            .filter(f"n_negative >= {self._min_posts}")
            .selectExpr(
                "* EXCEPT (n_before)",
                f"n_before / {windows_per_hour} AS baseline",
                f"n_negative * {windows_per_hour} > n_before * {self._factor} AS active",
                f"{utc_date('window_start')} AS day",
            )
        )
        upsert_keys = ["topic", "window_start"]
        return schedule.named("spikes").on_changes(
            windows, lambda changes, _batch: self.table.upsert(changes, upsert_keys)
        )

    def alerts(self) -> DataFrame:
        """Return the active alerts."""
        return self.table.read().filter("active").drop("active", "day")


class HashtagLeaderboard:
    """Maintain a table of the top hashtags per hour and label.

    Counts only increase, so a hashtag can enter the leaderboard only when its own count changes. Re-ranking the
    previous leaderboard with the updated counts is therefore exact, and the full counts stay in the state store.
    """

    _GROUP = ("day", "hour_start", "polarity")

    def __init__(self, spark: SparkSession, folder: str, top_n: int = 5):
        self._n_places = top_n
        schema = "hour_start timestamp, polarity string, place int, hashtag string, n_posts bigint, day date"
        self.table = PartitionedTable(spark, folder, schema, "day")

    def start(self, posts: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the query on a stream of labelled posts."""
        counts = (
            posts.filter("contains(raw_text, '#')")
            .selectExpr(
                "msg_time", "polarity", f"explode({hashtags('raw_text')}) AS hashtag"
            )
            .groupBy(
                *named(hour_start=period_start("msg_time", HOUR)), "polarity", "hashtag"
            )
            .agg(*named(n_posts="count(*)"))
        )
        counts_with_day = counts.selectExpr("*", f"{utc_date('hour_start')} AS day")
        return schedule.named("hashtags").on_changes(
            counts_with_day, self._refresh, large_state=True
        )

    def _refresh(self, changes: DataFrame, _batch: MicroBatch) -> None:
        def rerank(leaderboard: DataFrame) -> DataFrame:
            candidates = (
                leaderboard.drop("place")
                .unionByName(changes)
                .groupBy(*self._GROUP, "hashtag")
            )
            counts = candidates.agg(*named(n_posts="max(n_posts)"))
            return top_n_per_key(
                counts, self._n_places, self._GROUP, ["n_posts DESC", "hashtag"]
            )

        self.table.merge(changes, rerank)

    def board(self) -> DataFrame:
        """Return the current leaderboard."""
        return self.table.read().drop("day")


class WordCloud:
    """Track words that account for at least ``min_share`` of a label's word count, using a fixed-size sketch.

    The count error is at most ``min_share / 4`` of the total word count, regardless of arrival order. Words with
    a share as low as ``min_share / 2`` may therefore also appear.
    """

    def __init__(self, spark: SparkSession, folder: str, min_share: float = 0.002):
        self._share = min_share
        schema = "polarity string, n_words bigint, leaders array<struct<item: string, count: bigint>>"
        self._clouds = BatchLog(spark, folder, schema)

    def start(self, archived_posts: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the query on a stream of archived posts."""
        # A frequent-items sketch's error is bounded by 3.5 / max_items_tracked of the total item count.
        top_k = int(2 / self._share)
        max_items_tracked = int(14 / self._share)
        top_words = (
            archived_posts.filter(HAS_VALID_LABEL)
            .withColumn("words", tokenize("cleaned_text"))
            .selectExpr("polarity", "explode_outer(words) AS word")
            .filter("word IS NOT NULL")
            .groupBy("polarity")
            .agg(
                *named(
                    n_words="count(*)",
                    leaders=f"approx_top_k(word, {top_k}, {max_items_tracked})",
                )
            )
        )
        return schedule.named("word-cloud").on_changes(top_words, self._clouds.append)

    def words(self) -> DataFrame:
        """Return the current frequent words per label, with their approximate counts."""
        return (
            self._clouds.latest(["polarity"])
            .selectExpr(
                "polarity", "inline(leaders) AS (word, approx_count)", "n_words"
            )
            .filter(f"approx_count >= n_words * {0.75 * self._share}D")
        )
