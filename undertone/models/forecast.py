"""Forecast hourly post volume per label from its daily seasonality."""

from pyspark.sql import DataFrame

from undertone.functions.sql import named
from undertone.functions.times import HOUR, period_index
from undertone.sources.workspace import materialize


def hourly_volumes(posts: DataFrame) -> DataFrame:
    """Return ``day, hour, polarity, n`` for each UTC day with a labelled post, zero-filling all hours and labels."""
    epoch_hour = period_index("msg_time", HOUR)
    counts = posts.groupBy(
        *named(day=f"floor({epoch_hour} / 24)", hour=f"pmod({epoch_hour}, 24)"),
        "polarity",
    ).count()
    counts = materialize(counts)
    calendar = (
        counts.select("day")
        .distinct()
        .selectExpr("day", "explode(sequence(0L, 23L)) AS hour")
        .selectExpr("*", "explode(array('Positive', 'Negative')) AS polarity")
    )
    return calendar.join(counts, calendar.columns, "left").selectExpr(
        *calendar.columns, "coalesce(count, 0) AS n"
    )


def forecast_by_hour(volumes: DataFrame) -> DataFrame:
    """Return ``hour, polarity, forecast``: each hour's median across days, smoothed with the two adjacent hours.

    Spikes are rare, large and do not recur at the same hour, so the median is more robust than the mean.
    """
    return (
        volumes.groupBy("hour", "polarity")
        .agg(*named(typical="median(n)"))
        .selectExpr(
            "*", "inline(array((-1, 0.25D), (0, 0.5D), (1, 0.25D))) AS (shift, weight)"
        )
        .groupBy(*named(hour="pmod(hour + shift, 24)"), "polarity")
        .agg(*named(forecast="sum(typical * weight)"))
    )


def backtest_last_day(posts: DataFrame) -> DataFrame:
    """Return the last day's actual volumes and the forecast from prior days, which is 0 if there is no history."""
    volumes = hourly_volumes(posts)
    with_last_day = volumes.withColumn(
        "last_day", volumes.selectExpr("max(day)").scalar()
    )
    return (
        with_last_day.filter("day = last_day")
        .join(
            forecast_by_hour(with_last_day.filter("day < last_day")),
            ["hour", "polarity"],
            "left",
        )
        .selectExpr(
            f"timestamp_seconds((day * 24 + hour) * {HOUR}) AS hour_start",
            "polarity",
            "n AS n_actual",
            "coalesce(forecast, 0D) AS forecast",
        )
    )
