"""Data quality checks for the message feed: invalid messages, offset gaps and late arrivals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from undertone.functions.sql import with_column_computed_once, named
from undertone.operators.preprocess import clean_texts, decode
from undertone.operators.sequences import OFFSET_BLOCK, with_running_aggregates
from undertone.operators.word_lists import WordLists

TOPIC_PARTITION_KEYS = ("topic", "partition_id")
LATENESS_THRESHOLDS_SECONDS = (5, 60, 300, 600, 3600, 86400)

_REJECTION_REASON_EXPR = r"""CASE
    WHEN msg_value IS NULL THEN 'null_value'
    WHEN NOT is_valid_utf8(string(msg_value)) THEN 'bad_encoding'
    WHEN raw_text NOT RLIKE r'\S' THEN 'blank'
    WHEN size(words) = 0 THEN 'no_words'
END"""


def with_rejection_reason(messages: DataFrame, lists: WordLists) -> DataFrame:
    """Add a ``reason`` column explaining why a message cannot be scored, or null for valid messages."""
    return with_column_computed_once(
        clean_texts(decode(messages), lists), "reason", _REJECTION_REASON_EXPR
    ).select(*messages.columns, "reason")


def quarantine_messages(
    messages: DataFrame, lists: WordLists, folder: str
) -> DataFrame:
    """Sort messages, bytes and all, into the tables ``outcome=accepted`` and ``outcome=quarantined``.

    Both are written below ``folder`` in one pass. Returns the quarantine.
    """
    classified = with_rejection_reason(messages, lists).selectExpr(
        "*", "if(reason IS NULL, 'accepted', 'quarantined') AS outcome"
    )
    classified.write.parquet(folder, partitionBy="outcome")
    stored = messages.sparkSession.read.schema(classified.schema).parquet(folder)
    return stored.filter("outcome = 'quarantined'").drop("outcome")


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return one row per missing offset range in a topic partition, with the timestamps before and after the gap."""
    with_previous = with_running_aggregates(
        messages.select(*TOPIC_PARTITION_KEYS, "msg_offset", "msg_time"),
        TOPIC_PARTITION_KEYS,
        ["msg_offset"],
        {"previous": ("max", "(msg_offset, msg_time)")},
        OFFSET_BLOCK,
    )
    return with_previous.filter("msg_offset - previous.msg_offset > 1").selectExpr(
        *TOPIC_PARTITION_KEYS,
        "previous.msg_offset + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - previous.msg_offset - 1 AS n_missing",
        "previous.msg_time AS time_before",
        "msg_time AS time_after",
    )


def with_lateness(messages: DataFrame) -> DataFrame:
    """Add ``lateness_micros``: how far a message lags the maximum timestamp at earlier offsets in its partition."""
    with_max_time = with_running_aggregates(
        messages,
        TOPIC_PARTITION_KEYS,
        ["msg_offset"],
        {"newest": ("max", "msg_time")},
        OFFSET_BLOCK,
    )
    return with_max_time.selectExpr(
        "* EXCEPT (newest)",
        "greatest(unix_micros(newest) - unix_micros(msg_time), 0) AS lateness_micros",
    )


def profile_lateness(
    messages: DataFrame, thresholds: Sequence[int] = LATENESS_THRESHOLDS_SECONDS
) -> DataFrame:
    """Count the messages per topic that exceed each lateness threshold, given in seconds."""
    late_aggs = [
        f"struct({seconds}, count_if(lateness_micros > {seconds * 1_000_000}))"
        for seconds in thresholds
    ]
    return (
        with_lateness(messages.select(*TOPIC_PARTITION_KEYS, "msg_offset", "msg_time"))
        .groupBy("topic")
        .agg(*named(n_messages="count(*)", late=f"array({', '.join(late_aggs)})"))
        .selectExpr(
            "topic", "n_messages", "inline_outer(late) AS (allowance_seconds, n_late)"
        )
        .selectExpr(
            "topic",
            "allowance_seconds",
            "n_messages",
            "n_late",
            "n_late / n_messages AS late_share",
        )
    )
