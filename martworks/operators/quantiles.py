"""Exact medians and percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from martworks.operators.running import row_count, row_number, with_running_aggregates


def exact_quantiles(
    df: DataFrame, key: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return ``value_count``, ``median`` and one column per named percentile for each key.

    Null values are ignored. The median of an even number of values is the mean of the middle
    two. The p-th percentile is the value at rank ceil(p * n / 100) (nearest-rank method).

    Spark's exact ``percentile`` holds a group's values in the memory of one task. This function
    instead ranks the values, slicing hot keys as needed, and keeps only the required ranks.
    """
    values = df.select(*key, column).filter(col(column).isNotNull())
    ranked = with_running_aggregates(
        values, key, [column], _place=row_number(), _count=row_count()
    )

    def value_at(rank_sql: str) -> Column:
        return F.max(when(col("_place") == expr(rank_sql), col(column)))

    lower = value_at("(_count + 1) div 2")
    upper = value_at("_count div 2 + 1")
    return ranked.groupBy(*key).agg(
        count("*").alias("value_count"),
        when(lower == upper, lower).otherwise(lower / 2 + upper / 2).alias("median"),
        *(
            value_at(f"greatest(1, (_count * {int(percentile)} + 99) div 100)").alias(
                name
            )
            for name, percentile in percentiles.items()
        ),
    )
