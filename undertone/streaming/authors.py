"""Streaming jobs that track author sessions, negative streaks and replies to complaints.

Posts can be heavily skewed toward one author, so none of these jobs keys its state by author alone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from undertone.functions.posts import POSITION_COLUMNS, addressee
from undertone.functions.sql import named
from undertone.functions.times import HOUR, MINUTE, period_index
from undertone.operators.sequences import with_running_aggregates
from undertone.operators.spans import SPAN_AGGS, SPAN_SCHEMA, merge_spans
from undertone.sources.sinks import MicroBatch, BatchLog, BucketedHistoryTable
from undertone.sources.workspace import materialize
from undertone.streaming.schedule import Schedule


class AuthorSessions:
    """Sessionizes each author's posts, ending a session after more than ``gap_seconds`` of inactivity.

    The stream aggregates posts into fixed time slots the length of the gap. A slot never spans two sessions, so
    slots are merged into sessions at read time. Unlike a session window, this needs no watermark, and an
    arbitrarily late post can still merge two sessions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = 30 * MINUTE
    ):
        self._gap_seconds = gap_seconds
        self._slots = BatchLog(
            spark, folder, f"author string, slot bigint, {SPAN_SCHEMA}"
        )

    def start(self, posts: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the streaming query on labelled posts."""
        slot_cols = named(slot=period_index("msg_time", self._gap_seconds))
        slots_df = (
            posts.filter("author IS NOT NULL")
            .groupBy("author", *slot_cols)
            .agg(*named(**SPAN_AGGS))
        )
        return schedule.named("sessions").on_changes(
            slots_df, self._slots.append, large_state=True
        )

    def sessions(self) -> DataFrame:
        """Return all sessions so far, including those that are still open."""
        return merge_spans(
            self._slots.latest(["author", "slot"]), ["author"], self._gap_seconds
        )


class NegativeStreaks:
    """Tracks authors whose latest posts are all Negative.

    A late Positive post can break a streak at any point, so individual posts must be retained. Each batch appends its
    posts to their authors' buckets and logs updated streaks for those authors only. A bucket is compacted only when it
    reaches ``max_files`` files, which drops posts older than their author's latest Positive post.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_posts: int = 3,
        n_buckets: int = 32,
        max_files: int = 64,
    ):
        self._min_posts = min_posts
        self._n_buckets = n_buckets
        self._max_files = max_files
        self._recent_posts = BucketedHistoryTable(
            spark,
            f"{folder}/recent",
            "author string, topic string, partition_id bigint, msg_offset bigint, msg_time timestamp, "
            "is_negative boolean, cell bigint",
        )
        self.changes = BatchLog(
            spark,
            f"{folder}/streaks",
            "author string, n_posts bigint, first_time timestamp, last_time timestamp, listed boolean",
        )

    def start(self, posts: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the streaming query on labelled posts."""
        bucket_expr = f"pmod(xxhash64(author), {self._n_buckets}) AS cell"
        bucketed_df = posts.filter("author IS NOT NULL").selectExpr(
            "author",
            *POSITION_COLUMNS,
            "msg_time",
            "polarity = 'Negative' AS is_negative",
            bucket_expr,
        )
        return schedule.named("streaks").on_rows(bucketed_df, self._update)

    def _update(self, posts: DataFrame, batch: MicroBatch) -> None:
        new_df = materialize(_filter_since_last_positive(materialize(posts)))
        self._recent_posts.add(new_df)
        buckets = self._recent_posts.partitions_of(new_df)
        active_authors_df = materialize(new_df.select("author").distinct())
        recent_df = materialize(
            self._recent_posts.cells(buckets).join(active_authors_df, "author")
        )
        streak_aggs = named(
            n_posts="count_if(is_negative)",
            first_time="min(msg_time) FILTER (WHERE is_negative)",
            last_time="max(msg_time) FILTER (WHERE is_negative)",
            listed=f"count_if(is_negative) >= {self._min_posts}",
        )
        self.changes.append(
            _filter_since_last_positive(recent_df).groupBy("author").agg(*streak_aggs),
            batch,
        )
        if to_compact := [
            bucket
            for bucket in buckets
            if self._recent_posts.n_files(bucket) >= self._max_files
        ]:
            self._recent_posts.merge(
                new_df.filter(new_df.cell.isin(to_compact)), _filter_since_last_positive
            )

    def listed_authors(self) -> DataFrame:
        """Return the authors whose current streak has at least ``min_posts`` posts."""
        return self.changes.latest(["author"]).filter("listed").drop("listed")


def _filter_since_last_positive(posts: DataFrame) -> DataFrame:
    """Return each author's latest Positive timestamp and the deduplicated Negative posts after it."""
    last_positive_df = materialize(
        posts.filter("NOT is_negative")
        .groupBy("cell", "author", "is_negative")
        .agg(*named(msg_time="max(msg_time)"))
    )
    negatives_df = (
        posts.filter("is_negative")
        .join(
            last_positive_df.selectExpr("author", "msg_time AS cut"), "author", "left"
        )
        .filter("cut IS NULL OR msg_time > cut")
    )
    # Replayed batches produce duplicates. Deduplicate on the whole row to avoid skew from high-volume authors.
    deduplicated_df = (
        negatives_df.selectExpr("struct(* EXCEPT (cut)) AS post")
        .distinct()
        .select("post.*")
    )
    return deduplicated_df.unionByName(last_positive_df, allowMissingColumns=True)


class ComplaintReplies:
    """Counts the replies received within ``wait_seconds`` of each Negative post addressed to another account.

    Joining complaints to replies would be quadratic for a high-volume account pair. Instead, a running count gives
    the number of replies after the complaint and the number after its deadline, and the result is their difference.
    """

    _PAIR = ("complainant", "addressee")

    def __init__(self, spark: SparkSession, folder: str, wait_seconds: int = HOUR):
        self._wait_seconds = wait_seconds
        key_ddl = "topic string, partition_id bigint, msg_offset bigint"
        self._events = BucketedHistoryTable(
            spark,
            f"{folder}/events",
            f"{key_ddl}, msg_time timestamp, complainant string, addressee string, is_answer boolean, slot bigint",
            "slot",
        )
        self._outcomes = BatchLog(
            spark,
            f"{folder}/outcomes",
            f"{key_ddl}, addressee string, n_answers bigint, first_answer_time timestamp",
        )

    def start(self, posts: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the streaming query on labelled posts."""
        roles_expr = """array(
            (author AS complainant, recipient AS addressee, false AS is_answer),
            (recipient AS complainant, author AS addressee, true AS is_answer))"""
        events_df = (
            posts.selectExpr("*", f"{addressee('raw_text')} AS recipient")
            .filter("startswith(raw_text, '@') AND author != recipient")
            .selectExpr(
                "*",
                f"{period_index('msg_time', self._wait_seconds)} AS slot",
                f"inline({roles_expr})",
            )
            .filter("is_answer OR polarity = 'Negative'")
        )
        projected_df = events_df.select(
            *POSITION_COLUMNS, "msg_time", "slot", *self._PAIR, "is_answer"
        )
        return schedule.named("complaints").on_rows(projected_df, self._update)

    def _update(self, events_df: DataFrame, batch: MicroBatch) -> None:
        new_df = materialize(events_df)
        self._events.add(new_df)
        slots = self._events.partitions_of(new_df)
        # An event can affect complaints in its own slot and the previous one. Their replies may fall in the next slot.
        adjacent_slots_df = materialize(
            new_df.selectExpr(*self._PAIR, "slot", "explode(array(-1, 0, 1)) AS step")
            .groupBy(*self._PAIR, *named(slot="slot + step"))
            .agg(*named(is_stale="bool_or(step < 1)"))
        )
        candidates_df = self._events.cells(
            slot + offset for slot in slots for offset in (-1, 0, 1)
        ).join(adjacent_slots_df, [*self._PAIR, "slot"])
        affected_df = materialize(
            candidates_df.filter("is_answer OR is_stale").distinct()
        )
        self._outcomes.append(self._count_answers(affected_df), batch)

    def _count_answers(self, events_df: DataFrame) -> DataFrame:
        wait_expr = f"explode(if(is_answer, array(0L), array(0L, {self._wait_seconds * 1_000_000}L))) AS wait"
        timeline_df = events_df.selectExpr(
            *POSITION_COLUMNS, *self._PAIR, "msg_time", "is_answer", wait_expr
        ).selectExpr("*", "-unix_micros(msg_time) - wait AS age")
        running_aggs = {
            "n_later": ("sum", "int(is_answer)"),
            "next_time": ("min", "if(is_answer, msg_time, NULL)"),
        }
        return (
            with_running_aggregates(
                timeline_df,
                self._PAIR,
                ["age", "is_answer", *POSITION_COLUMNS],
                running_aggs,
            )
            .filter("NOT is_answer")
            .groupBy(*POSITION_COLUMNS, "addressee")
            .agg(
                *named(
                    n_answers="max(n_later) - min(n_later)", next_time="min(next_time)"
                )
            )
            .selectExpr(
                "* EXCEPT (next_time)",
                "if(n_answers > 0, next_time, NULL) AS first_answer_time",
            )
        )

    def complaints(self) -> DataFrame:
        """Return all complaints so far, including those without replies."""
        return self._outcomes.latest(POSITION_COLUMNS)
