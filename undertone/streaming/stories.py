"""Group streaming posts into emerging stories using keyword burst detection."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.streaming import StreamingQuery

from undertone.functions.posts import POSITION_COLUMNS
from undertone.functions.sql import named
from undertone.functions.times import DAY, HOUR, MINUTE, period_index, format_utc
from undertone.operators.sequences import over_clause
from undertone.operators.spans import SPAN_AGGS, SPAN_SCHEMA, merge_spans
from undertone.sources.sinks import MicroBatch, BucketedHistoryTable
from undertone.sources.workspace import materialize
from undertone.streaming.schedule import Schedule

_FIRST_POST_AGG = {"first_post": "min((first_time, first_post)).first_post"}

# Target number of word-count rows or posts per aggregation or sort task, regardless of batch size.
TASK_COUNTS = 250_000
TASK_POSTS = 100_000
_CHUNKS_PER_TASK = 4


def _compute_task_count(materialized_df: DataFrame, rows_per_task: int) -> int:
    return max(
        materialized_df.count() // rows_per_task + 1,
        materialized_df.sparkSession.sparkContext.defaultParallelism,
    )


@dataclass(frozen=True)
class BurstThresholds:
    """Thresholds for detecting a bursting word in a topic's time slot.

    The word must appear in at least ``min_posts`` posts, at ``min_lift`` times its baseline share or more, with a
    Poisson log-likelihood ratio of at least ``min_surprise``. The baseline covers the preceding 24 hours, excluding
    the most recent hour so that a story does not inflate its own baseline.
    """

    slot_seconds: int = 15 * MINUTE
    min_posts: int = 5
    min_lift: float = 5.0
    min_surprise: float = 10.0


class EmergingStories:
    """Detect stories from words whose frequency spikes within a topic, such as a new hashtag.

    Each post is assigned to its bursting word with the highest log-likelihood ratio, with ties going to the longest
    word, so no pairwise comparison of posts is needed. Posts without a bursting word belong to no story.

    Posts and word counts are bucketed by hour. A slot's posts are reassigned whenever it receives a post or its
    bursting words change, so the results are independent of arrival order and batch boundaries.
    """

    _SLOT = ("topic", "slot")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: BurstThresholds = BurstThresholds(),
    ):
        self._rule = rule
        self._cell = f"floor(slot * {rule.slot_seconds} / {HOUR}) AS cell"
        slot_schema = "topic string, slot bigint"
        self._posts = BucketedHistoryTable(
            spark,
            f"{folder}/posts",
            f"{slot_schema}, partition_id bigint, msg_offset bigint, msg_time timestamp, raw_text string, compound double, "
            "polarity string, words array<string>, cell bigint",
        )
        self._usage = BucketedHistoryTable(
            spark,
            f"{folder}/usage",
            f"{slot_schema}, word string, n bigint, batch_id bigint, cell bigint",
        )
        # Each recomputation of a slot writes one row per keyword, plus a null-keyword row for its unassigned posts.
        self._placed = BucketedHistoryTable(
            spark,
            f"{folder}/stories",
            f"{slot_schema}, keywords array<string>, keyword string, {SPAN_SCHEMA}, first_post string, batch_id bigint, "
            "cell bigint",
        )

    def start(self, posts: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the query on a stream of labelled posts."""
        slot_expr = f"{period_index('msg_time', self._rule.slot_seconds)} AS slot"
        columns = [
            *POSITION_COLUMNS,
            slot_expr,
            "msg_time",
            "raw_text",
            "compound",
            "polarity",
            "array_distinct(words) AS words",
        ]
        return schedule.named("stories").on_rows(
            posts.selectExpr(*columns).selectExpr("*", self._cell), self._update
        )

    def _update(self, posts: DataFrame, batch: MicroBatch) -> None:
        posts = materialize(posts)
        output_exprs = ("*", f"{batch.number}L AS batch_id", self._cell)
        self._posts.add(posts)
        hours = self._posts.partitions_of(posts)
        self._usage.add_as_dealt(self._word_counts(posts).selectExpr(*output_exprs))

        stale_slots = materialize(self._stale_slots(posts, hours, batch))
        assigned_posts = self._with_keyword(
            self._posts.cells(
                self._posts.partitions_of(stale_slots.selectExpr(self._cell))
            ),
            stale_slots,
        )
        summary_aggs = named(
            **SPAN_AGGS, first_post="min((msg_time, raw_text)).raw_text"
        )
        summaries = (
            assigned_posts.groupBy(*self._SLOT, "keyword")
            .agg(*summary_aggs)
            .join(stale_slots, list(self._SLOT))
        )
        self._placed.add(materialize(summaries.selectExpr(*output_exprs)))

    def _word_counts(self, posts: DataFrame) -> DataFrame:
        """Return the count ``n`` of posts containing each ``word`` per slot, range-partitioned by time."""
        n_tasks = _compute_task_count(posts, TASK_POSTS)
        # Salt each slot in proportion to its size and pre-aggregate, so a hot slot is spread across several tasks.
        salt_counts = posts.groupBy(*self._SLOT).agg(
            *named(n_lots=f"count(*) * {_CHUNKS_PER_TASK} DIV {TASK_POSTS} + 1")
        )
        salted_posts = posts.join(
            broadcast(salt_counts), list(self._SLOT), "left"
        ).selectExpr(
            *self._SLOT,
            "words",
            "pmod(xxhash64(partition_id, msg_offset), n_lots) AS lot",
        )
        # Append a null sentinel word to every post; its count is the slot's total number of posts.
        occurrences = salted_posts.repartition(n_tasks, *self._SLOT, "lot").selectExpr(
            *self._SLOT, "lot", "explode(array_append(words, NULL)) AS word"
        )
        subtotals = materialize(
            occurrences.groupBy(*self._SLOT, "lot", "word").count().drop("lot")
        )
        range_partitioned = subtotals.repartitionByRange(
            _compute_task_count(subtotals, TASK_COUNTS), "slot", "topic", "word"
        )
        return range_partitioned.groupBy(*self._SLOT, "word").agg(
            *named(n="sum(count)")
        )

    def _stale_slots(
        self, posts: DataFrame, hours: list[int], batch: MicroBatch
    ) -> DataFrame:
        """Return the slots invalidated by new posts in ``hours``, with their ``keywords`` in descending score order."""
        # A post affects its own slot and the baselines of slots in the following 24 hours.
        lookback_hours = DAY // HOUR
        affected_hours = {
            hour + offset for hour in hours for offset in range(lookback_hours + 1)
        }
        word_counts = self._usage.cells(
            hour - offset
            for hour in affected_hours
            for offset in range(lookback_hours + 1)
        )
        current_keywords = (
            self._breaking(word_counts)
            .selectExpr("*", self._cell)
            .filter(col("cell").isin(affected_hours))
            .groupBy(*self._SLOT)
            .agg(
                *named(
                    keywords="sort_array(collect_list((-surprise, -length(word), word))).word"
                )
            )
        )
        previous_keywords = self._keywords(
            self._placed.cells(affected_hours).filter(f"batch_id < {batch.number}")
        )
        return (
            current_keywords.join(
                previous_keywords.withColumnRenamed("keywords", "earlier"),
                list(self._SLOT),
                "full",
            )
            .join(posts.groupBy(*self._SLOT).count(), list(self._SLOT), "left")
            .filter(
                "keywords IS DISTINCT FROM earlier OR (keywords IS NOT NULL AND count > 0)"
            )
            .select(*self._SLOT, "keywords")
        )

    def _keywords(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy(*self._SLOT).agg(
            *named(keywords="max_by(keywords, batch_id)", batch_id="max(batch_id)")
        )

    def _with_keyword(self, posts: DataFrame, slot_keywords: DataFrame) -> DataFrame:
        # Hot slots have large keyword arrays, so drop the arrays before shuffling and sorting the posts.
        assigned_posts = posts.join(slot_keywords, list(self._SLOT)).selectExpr(
            "* EXCEPT (words, keywords)",
            "get(array_intersect(keywords, words), 0) AS keyword",
        )
        return assigned_posts.repartition(
            _compute_task_count(posts, TASK_POSTS), *POSITION_COLUMNS
        ).dropDuplicates(list(POSITION_COLUMNS))

    def _breaking(self, word_counts: DataFrame) -> DataFrame:
        rule = self._rule
        baseline_frame = f"RANGE BETWEEN {DAY // rule.slot_seconds} PRECEDING AND {HOUR // rule.slot_seconds + 1} PRECEDING"

        def with_baseline_count(df: DataFrame) -> DataFrame:
            return df.selectExpr(
                "*",
                f"coalesce(sum(n) {over_clause(['topic', 'word'], ['slot'], baseline_frame)}, 0) AS n_past",
            )

        def sum_batch_counts(df: DataFrame) -> DataFrame:
            return df.distinct().groupBy(*self._SLOT, "word").agg(*named(n="sum(n)"))

        post_counts = sum_batch_counts(word_counts.filter("word IS NULL"))
        slot_totals = materialize(
            with_baseline_count(post_counts).selectExpr(
                *self._SLOT, "(n, n_past) AS posts"
            )
        )
        # Each word has one row per slot and batch, regardless of frequency. All steps below reuse this partitioning.
        counts = sum_batch_counts(
            word_counts.repartition(
                _compute_task_count(word_counts, TASK_COUNTS), "topic", "word"
            ).filter("word IS NOT NULL")
        )
        # Few words reach min_posts in any slot, so compute baselines only for those that do.
        counts_with_peak = counts.selectExpr(
            "*", "max(n) OVER (PARTITION BY topic, word) AS peak"
        )
        return (
            with_baseline_count(counts_with_peak.filter(f"peak >= {rule.min_posts}"))
            .join(slot_totals, list(self._SLOT))
            .selectExpr(
                "*", "posts.n * ((n_past + 1) / (posts.n_past + 1)) AS expected"
            )
            .filter(f"n >= {rule.min_posts} AND n >= {rule.min_lift} * expected")
            .selectExpr(
                *self._SLOT, "word", "n * ln(n / expected) - n + expected AS surprise"
            )
            .filter(f"surprise >= {rule.min_surprise}")
        )

    def members(self) -> DataFrame:
        """Return the posts assigned to a story, each with the story's ``keyword``."""
        assigned_posts = self._with_keyword(
            self._posts.read(), self._keywords(self._placed.read())
        )
        return assigned_posts.filter("keyword IS NOT NULL").drop("batch_id", "cell")

    def timeline(self) -> DataFrame:
        """Return each story's post count and sentiment per time slot."""
        latest_batches = self._keywords(self._placed.read()).drop("keywords")
        current_summaries = (
            self._placed.read()
            .join(latest_batches, [*self._SLOT, "batch_id"])
            .filter("keyword IS NOT NULL")
        )
        return current_summaries.drop("keywords", "batch_id", "cell").distinct()

    def stories(self) -> DataFrame:
        """Return one row per story so far. A keyword that bursts again after a one-hour gap starts a new story."""
        spans = merge_spans(
            self.timeline(),
            ["topic", "keyword"],
            HOUR,
            peak_slot_posts="max(n_posts)",
            **_FIRST_POST_AGG,
        )
        story_id_expr = (
            f"concat_ws('/', topic, keyword, {format_utc('first_time')}) AS story_id"
        )
        return spans.filter(f"n_posts >= {self._rule.min_posts}").selectExpr(
            story_id_expr, "*"
        )
