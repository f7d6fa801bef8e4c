"""Sessionize pre-aggregated time slots into spans of activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from undertone.functions.posts import COMPOUND_UNITS, COUNT_AGGS
from undertone.functions.sql import named
from undertone.operators.sequences import over_clause

# Aggregates over the labelled posts in one time slot.
SPAN_AGGS = {
    "first_time": "min(msg_time)",
    "last_time": "max(msg_time)",
    **COUNT_AGGS,
    "units": f"sum({COMPOUND_UNITS})",
}
SPAN_SCHEMA = "first_time timestamp, last_time timestamp, n_posts bigint, n_negative bigint, units bigint"


def merge_spans(
    slots: DataFrame, keys: Sequence[str], gap_seconds: int, **extra_aggs: str
) -> DataFrame:
    """Merge each key's time slots that are at most ``gap_seconds`` apart, also computing ``extra_aggs`` per span.

    Each key has one row per slot, so its window size is bounded by the time range rather than the post count.
    """
    window = over_clause(keys, ["first_time"])
    gap_micros_expr = f"unix_micros(first_time) - unix_micros(lag(last_time) {window})"
    return (
        slots.selectExpr(
            "*", f"{gap_micros_expr} > {gap_seconds * 1_000_000} AS _opens"
        )
        .selectExpr("*", f"count_if(_opens) {window} AS _span")
        .groupBy(*keys, "_span")
        .agg(
            *named(
                first_time="min(first_time)",
                last_time="max(last_time)",
                n_posts="sum(n_posts)",
                n_negative="sum(n_negative)",
                mean_compound="sum(units) / sum(n_posts) / 10000",
                **extra_aggs,
            )
        )
        .drop("_span")
    )
