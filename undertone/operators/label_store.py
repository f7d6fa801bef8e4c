"""Labelled post tables, updated incrementally as messages arrive and the lexicon changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from undertone.functions.posts import POSITION_COLUMNS
from undertone.functions.sql import with_column_computed_once, named, string_literal
from undertone.functions.text import tokenize
from undertone.functions.times import utc_date
from undertone.operators.delivery import TOPIC_PARTITION_KEYS
from undertone.operators.preprocess import TOKENS_EXPR
from undertone.operators.scoring import label_messages, label_stored_text
from undertone.operators.sequences import over_clause
from undertone.operators.word_lists import WordLists
from undertone.operators.word_table import WordTable
from undertone.sources.sinks import BatchLog, PartitionedTable
from undertone.sources.workspace import materialize

_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, msg_time timestamp, cleaned_text string, "
    "compound double, polarity string"
)
_COLUMNS = (*POSITION_COLUMNS, "msg_time", "cleaned_text", "compound", "polarity")

# Maximum number of topic partition ranges in the pushed-down scan filter.
_MAX_PUSHDOWN_RANGES = 128


class IncrementalLoader:
    """Appends new labelled messages to a table on each scheduled run.

    Each run writes its posts, then commits offsets derived from the written posts. If a run fails between
    the two writes, the next run completes it, so no message is duplicated or skipped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.posts = BatchLog(spark, f"{folder}/posts", _SCHEMA)
        self.offsets = BatchLog(
            spark,
            f"{folder}/offsets",
            "topic string, partition_id bigint, last_offset bigint",
        )

    def run(self, messages: DataFrame, lists: WordLists) -> bool:
        """Label and store the messages after the committed offsets. Return whether there were any."""
        batch_id = self.offsets.next_batch("load")
        committed_offsets = self.offsets.before(batch_id)
        new_messages = filter_after_offsets(messages, committed_offsets)
        was_interrupted = self.posts.has(batch_id)
        if not was_interrupted and new_messages.isEmpty():
            return False
        stored_posts = self.posts.append(
            label_messages(new_messages, lists).select(*_COLUMNS), batch_id
        )
        offsets = stored_posts.selectExpr(
            *TOPIC_PARTITION_KEYS, "msg_offset AS last_offset"
        ).unionByName(committed_offsets)
        self.offsets.append(
            offsets.groupBy(*TOPIC_PARTITION_KEYS).agg(
                *named(last_offset="max(last_offset)")
            ),
            batch_id,
        )
        if was_interrupted:
            self.run(messages, lists)
        return True

    def summary(self) -> DataFrame:
        """Return the row counts by label and the maximum stored offset for each topic partition."""
        return (
            self.posts.read()
            .groupBy(*TOPIC_PARTITION_KEYS)
            .agg(
                *named(
                    n_rows="count(*)",
                    n_positive="count_if(polarity = 'Positive')",
                    n_negative="count_if(polarity = 'Negative')",
                    n_unlabelled="count_if(polarity IS NULL)",
                    last_offset="max(msg_offset)",
                )
            )
        )


def filter_after_offsets(
    messages: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Return messages after their topic partition's ``last_offset``, plus all messages from new partitions.

    A join does the exact filtering. A pushdown filter first lets Parquet skip data below the minimum offset of each
    partition range. Ranges contain only consecutive known partitions, so new partitions are never filtered out.
    """
    range_size = 2 * committed_offsets.count() // _MAX_PUSHDOWN_RANGES + 1
    partition_ranges = (
        committed_offsets.selectExpr(
            "*", f"row_number() {over_clause(['topic'], ['partition_id'])} AS place"
        )
        .groupBy(
            "topic",
            *named(
                run="CAST(partition_id AS decimal(20)) - place",
                part=f"place DIV {range_size}",
            ),
        )
        .agg(
            *named(
                low="min(partition_id)",
                high="max(partition_id)",
                offset="min(last_offset)",
                n="count(*)",
            )
        )
        .orderBy(desc("n"), "topic", "low")
        .take(_MAX_PUSHDOWN_RANGES)
    )
    pushdown_filters = [
        f"(topic != {string_literal(row.topic)} OR partition_id < {row.low}L OR partition_id > {row.high}L"
        f" OR msg_offset > {row.offset}L)"
        for row in partition_ranges
    ]
    joined_df = messages.filter(" AND ".join(pushdown_filters) or "true").join(
        committed_offsets, list(TOPIC_PARTITION_KEYS), "left"
    )
    return joined_df.filter("last_offset IS NULL OR msg_offset > last_offset").drop(
        "last_offset"
    )


def get_label_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table of labelled messages, partitioned by day."""
    return PartitionedTable(spark, folder, f"{_SCHEMA}, post_day date", "post_day")


def store_labels(
    messages: DataFrame, lists: WordLists, table: PartitionedTable
) -> None:
    """Label messages and overwrite their day partitions in ``table``."""
    table.replace(
        label_messages(messages, lists).selectExpr(
            *_COLUMNS, f"{utc_date('msg_time')} AS post_day"
        )
    )


def relabel(table: PartitionedTable, lists: WordLists, edits: DataFrame) -> DataFrame:
    """Rescore stored posts after lexicon edits, then upsert and return those whose score changed.

    ``lists`` must already include ``edits``. Only posts containing a form of an edited word are rescored, using
    their stored cleaned text, and only day partitions with changes are rewritten.
    """
    inflected_forms = lists.forms.join(
        edits.selectExpr("word AS noun"), "noun", "left_semi"
    )
    edited_words = edits.select("word").union(inflected_forms.select("word")).distinct()
    edit_lookup = WordTable(edited_words.selectExpr("word", "true AS entry"))
    flagged_posts = edit_lookup.look_up(
        table.read().withColumn("words", tokenize("cleaned_text")),
        TOKENS_EXPR,
        "_edited",
    )
    affected_posts = with_column_computed_once(
        flagged_posts, "_is_affected", "array_contains(_edited, true)"
    ).filter("_is_affected")
    stored_posts = affected_posts.drop(
        "words", "_edited", "_is_affected"
    ).withColumnsRenamed({"compound": "old_compound", "polarity": "old_polarity"})
    changes = materialize(
        label_stored_text(stored_posts, lists).filter("compound != old_compound")
    )
    table.upsert(changes.drop("old_compound", "old_polarity"), POSITION_COLUMNS)
    return changes.selectExpr(
        *POSITION_COLUMNS,
        "old_compound",
        "compound AS new_compound",
        "old_polarity",
        "polarity AS new_polarity",
    )
