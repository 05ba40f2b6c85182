"""Single-pass approximate aggregations using mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    nanvl,
    spark_partition_id,
    when,
    xxhash64,
)

# 2^14 registers give a standard error of 0.8% in 16 kB.
DISTINCT_SKETCH_BITS = 14
# Sketches are pre-merged in this many groups so that no task receives one from every map task.
MERGE_GROUPS = 256


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch that can be stored and merged."""
    # Hash first to support all data types and empty strings, which the sketch would skip.
    return hll_sketch_agg(
        when(value.isNotNull(), xxhash64(value)), DISTINCT_SKETCH_BITS
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find values that account for at least ``min_share`` of a string column's non-null rows.

    Returns ``column_name``, ``value``, ``estimated_rows`` and ``non_null_rows``. The Misra-Gries
    sketch has an error below ``min_share / 8`` on any input, so a ``0.75 * min_share`` threshold
    misses no frequent value and reports none with a share below ``min_share / 2``.
    """
    num_counters = math.ceil(32 / min_share)
    top_k = math.ceil(2 / min_share)
    values = df.unpivot([], list(columns), "column_name", "value").dropna()
    partial = values.groupBy("column_name", spark_partition_id() % MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(value, {num_counters})").alias("summary"),
        count("*").alias("non_null_rows"),
    )
    merged = partial.groupBy("column_name").agg(
        expr(f"approx_top_k_estimate(approx_top_k_combine(summary), {top_k})").alias(
            "top"
        ),
        F.sum("non_null_rows").alias("non_null_rows"),
    )
    candidates = merged.select(
        "column_name", inline("top").alias("value", "estimated_rows"), "non_null_rows"
    )
    return candidates.filter(
        col("estimated_rows") >= 0.75 * min_share * col("non_null_rows")
    )


def approx_quantiles(
    df: DataFrame,
    key: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return ``value_count`` and an observed value near the percentile for each key and ``pct``.

    With 99% confidence, the rank error is at most ``rank_error`` times the key's non-null row
    count. The probability of twice that error is negligible.
    """
    percentiles = sorted(percentiles)
    # Size the KLL sketch for the target error using the empirical fit from Apache DataSketches.
    sketch_size = math.ceil((2.296 / rank_error) ** (1 / 0.9723))
    # Map NaN to infinity: it sorts above all numbers, but the sketch would skip it.
    numeric_value = nanvl(col(column).cast("double"), lit(math.inf))
    partial = (
        df.filter(col(column).isNotNull())
        .groupBy(*key, spark_partition_id() % MERGE_GROUPS)
        .agg(
            count("*").alias("value_count"),
            F.max(column).alias("greatest"),
            kll_sketch_agg_double(numeric_value, sketch_size).alias("summary"),
        )
    )
    ranks = lit([percentile / 100 for percentile in percentiles])
    estimates = kll_sketch_get_quantile_double(
        kll_merge_agg_double("summary", sketch_size), ranks
    )
    merged = partial.groupBy(*key).agg(
        F.sum("value_count").alias("value_count"),
        F.max("greatest").alias("greatest"),
        estimates.alias("estimates"),
    )
    quantiles = expr("transform(estimates, x -> if(x = double('inf'), greatest, x))")
    by_percentile = map_from_arrays(lit(percentiles), quantiles)
    return merged.select(
        *key, "value_count", explode(by_percentile).alias("pct", column)
    )
