"""Apply tombstones from the message stream to stored posts and their counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.streaming import StreamingQuery

from undertone.functions.posts import POSITION_COLUMNS
from undertone.functions.sql import named
from undertone.functions.times import COUNT_WINDOW, period_start, utc_date
from undertone.sources.sinks import (
    MicroBatch,
    BatchLog,
    BucketedHistoryTable,
    PartitionedTable,
)
from undertone.sources.workspace import fits_broadcast, materialize
from undertone.streaming.counting import COUNTS_KEY
from undertone.streaming.schedule import Schedule

_OWNER_KEYS = ["topic", "partition_id", "owner"]
_WINDOW_START_EXPR = f"{period_start('msg_time', COUNT_WINDOW)} AS window_start"
_COUNTS_SCHEMA = "window_start timestamp, polarity string, n bigint, day date"
_IS_TOMBSTONE = "polarity IS NULL AND owner IS NOT NULL"
_OWNER_JOIN_CONDITION = " AND ".join(
    f"message.{name} = marker.{name}" for name in _OWNER_KEYS
)
_IS_ERASED = f"{_OWNER_JOIN_CONDITION} AND message.msg_offset < marker.msg_offset"
# The hash has bounded cardinality, so its distinct values can be broadcast regardless of the tombstone count.
_OWNER_HASH_EXPR = f"pmod(xxhash64({', '.join(_OWNER_KEYS)}), {1 << 22})"


class _LatestTombstones:
    """The latest tombstone for each owner in a micro-batch.

    If the tombstones are too large to broadcast, rows are prefiltered by owner hash so only candidates are shuffled.
    """

    def __init__(self, tombstones: DataFrame):
        latest_aggs = named(
            msg_offset="max(msg_offset)", msg_time="max_by(msg_time, msg_offset)"
        )
        self.markers = materialize(
            tombstones.groupBy(*_OWNER_KEYS, "cell").agg(*latest_aggs)
        )
        self._are_few = fits_broadcast(self.markers)

    def _sift(self, df: DataFrame, join_type: str) -> DataFrame:
        owner_hashes = self.markers.selectExpr(
            f"{_OWNER_HASH_EXPR} AS short_hash"
        ).distinct()
        return df.join(
            broadcast(owner_hashes), expr(f"{_OWNER_HASH_EXPR} = short_hash"), join_type
        )

    def _match(self, df: DataFrame, join_type: str) -> DataFrame:
        tombstones = broadcast(self.markers) if self._are_few else self.markers
        return df.alias("message").join(
            tombstones.alias("marker"), expr(_IS_ERASED), join_type
        )

    def erased(self, df: DataFrame) -> DataFrame:
        """Return the rows with a lower offset than their owner's latest tombstone."""
        return self._match(
            df if self._are_few else self._sift(df, "left_semi"), "left_semi"
        )

    def remaining(self, df: DataFrame) -> DataFrame:
        """Return the rows that are not erased. Each evaluation of the result scans ``df`` once, without a shuffle."""
        if self._are_few:
            return self._match(df, "left_anti")
        retained_candidates = materialize(
            self._match(self._sift(df, "left_semi"), "left_anti")
        )
        return self._sift(df, "left_anti").unionByName(retained_candidates)


class ErasableLabels:
    """A table of labelled posts and their counts per label and window, with support for erasure by author.

    A *tombstone* is a message with a key but no value. It erases the posts with the same key at lower offsets in its
    topic partition. Posts are bucketed by key, so a batch appends its posts, scans only its tombstones' buckets, and
    rewrites only those that contain an erased post. Only a hash of an erased author's key is retained.
    """

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int = 16):
        self._n_buckets = n_buckets
        # Tombstones are also stored, with a null label, so a bucket is rewritten even if all its posts are erased.
        self._messages = BucketedHistoryTable(
            spark,
            f"{folder}/posts",
            "topic string, partition_id bigint, msg_offset bigint, msg_time timestamp, raw_text string, "
            "polarity string, owner string, cell bigint",
        )
        self._new_totals = BatchLog(spark, f"{folder}/changes", _COUNTS_SCHEMA)
        self._counts = PartitionedTable(
            spark, f"{folder}/counts", _COUNTS_SCHEMA, "day"
        )

    def start(self, labelled_messages: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the query on labelled messages, which must arrive in offset order within each topic partition."""
        owner_expr = "if(length(msg_key) > 0, sha2(msg_key, 256), NULL) AS owner"
        bucket_expr = f"pmod(xxhash64(topic, partition_id, coalesce(owner, string(msg_offset))), {self._n_buckets}) AS cell"
        messages = labelled_messages.selectExpr(
            *POSITION_COLUMNS,
            "msg_time",
            "raw_text",
            "polarity",
            owner_expr,
            bucket_expr,
        )
        return schedule.named("erasure").on_rows(messages, self._update)

    def _update(self, messages: DataFrame, batch: MicroBatch) -> None:
        messages = materialize(messages)
        is_replay = self._new_totals.has(batch)
        tombstones = _LatestTombstones(messages.filter(_IS_TOMBSTONE))
        new_messages = tombstones.remaining(messages)
        candidates = self._messages.cells(
            self._messages.partitions_of(tombstones.markers)
        )
        erased = materialize(
            tombstones.erased(candidates).select("msg_time", "polarity", "cell")
        )
        # Log the totals exactly once, before modifying any table, so all later steps are safe to retry.
        totals = self._new_totals.append(
            self._totals_after(new_messages, erased), batch
        )
        self._counts.upsert(totals.drop("batch_id"), COUNTS_KEY)
        if is_replay:
            self._messages.add(new_messages)
            self._messages.merge(
                new_messages,
                lambda df: tombstones.remaining(df).dropDuplicates(
                    list(POSITION_COLUMNS)
                ),
            )
        else:
            # Rewrite buckets before appending the batch's posts, so those posts are written only once.
            is_rewritten = col("cell").isin(self._messages.partitions_of(erased))
            tombstones_to_merge = tombstones.markers.filter(is_rewritten)
            self._messages.merge(
                tombstones_to_merge,
                lambda df: tombstones.remaining(df).unionByName(
                    tombstones_to_merge, allowMissingColumns=True
                ),
            )
            self._messages.add(
                new_messages.filter(~(expr(_IS_TOMBSTONE) & is_rewritten))
            )

    def _totals_after(self, new_messages: DataFrame, erased: DataFrame) -> DataFrame:
        deltas = new_messages.selectExpr(
            _WINDOW_START_EXPR, "polarity", "1 AS step"
        ).union(erased.selectExpr(_WINDOW_START_EXPR, "polarity", "-1"))
        net_changes = (
            deltas.filter("polarity IS NOT NULL")
            .groupBy(*COUNTS_KEY)
            .agg(*named(change="sum(step)"))
        )
        return net_changes.join(
            self._counts.read(), list(COUNTS_KEY), "left"
        ).selectExpr(
            *COUNTS_KEY,
            "coalesce(n, 0) + change AS n",
            f"{utc_date('window_start')} AS day",
        )

    def counts(self) -> DataFrame:
        """Return the count ``n`` of remaining posts per ``window_start`` and ``polarity``, omitting zero counts."""
        return self._counts.read().filter("n > 0").drop("day")

    def posts(self) -> DataFrame:
        """Return the remaining posts, each with the stored count for its label and window."""
        posts_with_counts = (
            self._messages.read()
            .selectExpr("*", _WINDOW_START_EXPR)
            .join(self.counts(), list(COUNTS_KEY))
        )
        return posts_with_counts.selectExpr(
            *POSITION_COLUMNS, "msg_time", "raw_text", "polarity", "n AS n_in_window"
        )
