"""Compare streaming labels with human ratings as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from undertone.functions.posts import POSITION_COLUMNS
from undertone.functions.sql import named
from undertone.functions.times import DAY, utc_date
from undertone.sources.sinks import MicroBatch, BatchLog, BucketedHistoryTable
from undertone.sources.workspace import materialize
from undertone.streaming.schedule import Schedule

# Co-locate each post with its ratings. A bucket covers about 260,000 offsets of one topic partition.
_BUCKET_EXPR = "xxhash64(topic, partition_id, shiftright(msg_offset, 18)) AS cell"


class AccuracyMonitor:
    """Track agreement between labels and ratings submitted within ``wait_seconds`` of a post, per topic and day.

    Both streams are written to one table, and a match is counted in the batch where its later side arrives. A batch
    reads only the buckets of the posts it references, regardless of event time. Either stream may lag the other by
    any amount, and a viral post's ratings are not concentrated in a single state partition.
    """

    def __init__(self, spark: SparkSession, folder: str, wait_seconds: int = DAY):
        self._wait_micros = wait_seconds * 1_000_000
        self._events = BucketedHistoryTable(
            spark,
            f"{folder}/events",
            "topic string, partition_id bigint, msg_offset bigint, micros bigint, label string, is_post boolean, "
            "n bigint, batch_id bigint, cell bigint",
        )
        self._increments = BatchLog(
            spark,
            f"{folder}/agreement",
            "topic string, post_day date, n_ratings bigint, n_agree bigint",
        )

    def start(
        self, posts: DataFrame, ratings: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        """Start the query on a stream of labelled posts and a stream of ratings."""
        post_events = posts.selectExpr(
            *POSITION_COLUMNS,
            "unix_micros(msg_time) AS micros",
            "polarity AS label",
            "true AS is_post",
        )
        rating_events = ratings.filter("rating IN ('Positive', 'Negative')").selectExpr(
            *POSITION_COLUMNS,
            "unix_micros(rated_at) AS micros",
            "rating AS label",
            "false AS is_post",
        )
        return schedule.named("accuracy").on_rows(
            post_events.unionByName(rating_events), self._update
        )

    def _update(self, events: DataFrame, batch: MicroBatch) -> None:
        event_counts = events.groupBy(*events.columns).agg(*named(n="count(*)"))
        new_events = materialize(
            event_counts.selectExpr("*", f"{batch.number}L AS batch_id", _BUCKET_EXPR)
        )
        stored_events = self._events.cells(
            self._events.partitions_of(new_events)
        ).filter(f"batch_id < {batch.number}")
        prior_events = materialize(
            stored_events.join(
                materialize(new_events.select(*POSITION_COLUMNS).distinct()),
                list(POSITION_COLUMNS),
            ).distinct()
        )
        self._events.add(new_events)
        matches = self._matches(
            posts=prior_events.unionByName(new_events), ratings=new_events
        ).unionByName(self._matches(posts=new_events, ratings=prior_events))
        counts = matches.groupBy("topic", "post_day").agg(
            *named(n_ratings="sum(n)", n_agree="sum(if(agrees, n, 0))")
        )
        self._increments.append(counts, batch)

    def _matches(self, posts: DataFrame, ratings: DataFrame) -> DataFrame:
        labels = posts.filter("is_post").selectExpr(
            *POSITION_COLUMNS, "micros AS posted", "label AS polarity"
        )
        return (
            ratings.filter("NOT is_post")
            .join(labels, list(POSITION_COLUMNS))
            .filter(f"micros - posted BETWEEN 0 AND {self._wait_micros}")
            .selectExpr(
                "*",
                f"{utc_date('timestamp_micros(posted)')} AS post_day",
                "label = polarity AS agrees",
            )
        )

    def agreement(self) -> DataFrame:
        """Return cumulative counts of matched ratings and the agreement rate per topic and day."""
        total_aggs = named(
            n_ratings="sum(n_ratings)",
            n_agree="sum(n_agree)",
            agreement="sum(n_agree) / sum(n_ratings)",
        )
        return self._increments.read().groupBy("topic", "post_day").agg(*total_aggs)
