"""Forecast daily row counts as a baseline for validating new loads.

The forecast is a weekly level times each weekday's share of the week. Both are means of
quartiles, so they are robust to outliers such as promotions or outages. Both are estimated from
the full history, with exponentially decaying weights for the level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from martworks.operators.combine import join_on_key
from martworks.scratch import materialize

FORECAST_DAYS = 28
# Percentile weights must be integers. They decay from this value on the latest day to a floor of 1.
FULL_WEIGHT = 10**9


def forecast_daily_rows(
    df: DataFrame, key: str, date_column: str, half_life_days: float = 14
) -> DataFrame:
    """Return ``actual_rows`` and ``expected_rows`` per key for the last ``FORECAST_DAYS`` days.

    Only earlier rows are used for fitting, and a key without any gets no forecast. After the
    first aggregation each key has at most one row per day, so window partitions stay small.
    """
    counts = materialize(
        df.filter(col(date_column).isNotNull()).groupBy(key, date_column).count()
    )
    ((forecast_start,),) = counts.agg(
        date_sub(F.max(date_column), FORECAST_DAYS - 1)
    ).collect()
    forecast_start = lit(forecast_start).cast("date")
    offset = col("offset")
    count = zeroifnull("count")
    counts = counts.select(
        key, datediff(date_column, forecast_start).alias("offset"), "count"
    )

    # Pad each key's history to whole weeks, and to at least the forecast horizon.
    start = least(floor(F.min(offset) / 7).cast("int") * 7, lit(-FORECAST_DAYS))
    starts = counts.filter(offset < 0).groupBy(key).agg(start.alias("offset"))
    calendar = starts.withColumn(
        "offset", explode(sequence(offset, lit(FORECAST_DAYS - 1)))
    )
    daily_counts = join_on_key(
        calendar, counts, [key, "offset"], "left", null_safe=True
    )

    week_window = Window.partitionBy(key, floor(offset / 7))
    weekday_window = Window.partitionBy(key, pmod(offset, 7))
    share = when(offset < 0, try_divide(count, F.sum(count).over(week_window)))
    level = when(offset < 0, try_divide(count, "usual_share"))
    decay_weight = floor(FULL_WEIGHT * F.pow(2.0, (offset + 1) / half_life_days)) + 1
    return (
        daily_counts.repartition(key)
        .withColumn("share", share)
        .withColumn("usual_share", _rolling_quartile_mean(col("share"), weekday_window))
        .withColumn(
            "level",
            _rolling_quartile_mean(level, Window.partitionBy(key), decay_weight),
        )
        .filter(offset >= 0)
        .select(
            key,
            date_add(forecast_start, offset).alias(date_column),
            count.alias("actual_rows"),
            zeroifnull(col("level") * col("usual_share")).alias("expected_rows"),
        )
    )


def _rolling_quartile_mean(
    value: Column, window: WindowSpec, weight: Column | int = 1
) -> Column:
    """Return the mean of the three quartiles of the non-null values in ``window``."""
    quartiles = percentile(value, [0.25, 0.5, 0.75], weight).over(window)
    return aggregate(quartiles, lit(0.0), lambda total, quartile: total + quartile) / 3
