"""Sentiment label counts over time windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from undertone.functions.posts import HAS_VALID_LABEL
from undertone.functions.sql import named
from undertone.functions.times import COUNT_WINDOW, DAY, HOUR, period_index
from undertone.operators.sequences import with_running_aggregates


def window_counts(
    posts: DataFrame,
    time_column: str,
    keys: Sequence[str] = ("polarity",),
    seconds: int = COUNT_WINDOW,
    count: str = "count(*)",
) -> DataFrame:
    """Count batch or streaming rows per epoch-aligned tumbling window. Rows with a null ``time_column`` are dropped.

    For pre-aggregated input, pass the aggregate expression that sums the post counts as ``count``.
    """
    counts = posts.groupBy(window(time_column, f"{seconds} seconds"), *keys).agg(
        *named(count=count)
    )
    return counts.selectExpr(
        "window.start AS window_start", "window.end AS window_end", *keys, "count AS n"
    )


def to_chart_bars(counts: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the label and count of each group. Windows are not summed, so each label has one bar per window."""
    return counts.select(*extra_columns, "polarity", "n")


def compute_net_sentiment_series(posts: DataFrame) -> DataFrame:
    """Return counts, trailing one-hour net sentiment and a running balance for every window of each day with posts."""
    slots_per_day = DAY // COUNT_WINDOW
    slots_per_hour = HOUR // COUNT_WINDOW
    counts = (
        posts.filter(f"stamped_at IS NOT NULL AND {HAS_VALID_LABEL}")
        .groupBy(*named(slot=period_index("stamped_at", COUNT_WINDOW)))
        .agg(
            *named(
                positive="count_if(polarity = 'Positive')",
                negative="count_if(polarity = 'Negative')",
            )
        )
    )
    time_spine = (
        counts.selectExpr(f"slot - pmod(slot, {slots_per_day}) AS midnight")
        .distinct()
        .selectExpr(
            f"explode(sequence(midnight, midnight + {slots_per_day - 1})) AS slot"
        )
    )
    rolling_stats = (
        counts.selectExpr("*", f"explode(sequence(0, {slots_per_hour - 1})) AS age")
        .groupBy(*named(slot="slot + age"))
        .agg(
            *named(
                n_positive="sum(if(age = 0, positive, 0))",
                n_negative="sum(if(age = 0, negative, 0))",
                trailing_net="sum(positive - negative) / sum(positive + negative)",
            )
        )
    )
    series = time_spine.join(rolling_stats, "slot", "left").fillna(
        0, ["n_positive", "n_negative"]
    )
    balance_agg = {"balance_before": ("sum", "n_positive - n_negative")}
    return with_running_aggregates(
        series, [], ["slot"], balance_agg, block=f"floor(slot / {slots_per_day})"
    ).selectExpr(
        f"timestamp_seconds(slot * {COUNT_WINDOW}) AS window_start",
        "n_positive",
        "n_negative",
        "trailing_net",
        "balance_before + n_positive - n_negative AS running_balance",
    )
