"""Checks for freshness, late-arriving data and volume anomalies."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    sequence,
    sort_array,
    when,
)

from martworks.functions.time import (
    micros_between,
    start_of_hour,
    timestamp_ntz_literal,
)
from martworks.operators.checks import accepted_values, violates_check
from martworks.operators.running import Ordering, running_max
from martworks.sources.raw import ORDER_STATUSES

LATE_AFTER = timedelta(hours=24)
BASELINE_DAYS = 28
# Daily volume is flagged as low below half the baseline and as high above twice the baseline.
VOLUME_FACTOR = 2


def latest_update(now: datetime) -> Column:
    """Return an aggregate for the maximum ``updated_at``, ignoring future timestamps."""
    return F.max(
        when(col("updated_at") <= timestamp_ntz_literal(now), col("updated_at"))
    )


def check_freshness(
    df: DataFrame, now: datetime, warn_after: timedelta, error_after: timedelta
) -> DataFrame:
    """Return one row with the row count, age of the latest update and freshness status."""
    metrics_df = df.agg(
        F.count("*").alias("row_count"),
        count_if(col("updated_at").isNull()).alias("null_times"),
        count_if(col("updated_at") > timestamp_ntz_literal(now)).alias("future_rows"),
        latest_update(now).alias("latest_updated_at"),
    )
    age_seconds = (timestamp_ntz_literal(now) - col("latest_updated_at")).cast("long")
    status = (
        when(age_seconds <= warn_after.total_seconds(), "pass")
        .when(age_seconds <= error_after.total_seconds(), "warn")
        .otherwise("error")
    )
    return metrics_df.withColumns({"age_seconds": age_seconds, "status": status})


def _is_late(late_after: timedelta) -> Column:
    return col("received_at") - col("updated_at") > lit(late_after)


def summarize_delivery_lateness(
    order_changes: DataFrame, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Summarize duplicate, late, early and out-of-order changes for each batch."""
    df = order_changes.select(
        "change_id", "batch_no", "order_id", "received_at", "updated_at"
    )
    deduplicated_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    arrival_order = Ordering.sampled_from(df, ["order_id"], ["change_id"])
    annotated_df = arrival_order.annotate(
        deduplicated_df, newest=running_max(col("updated_at"))
    )

    lag = micros_between(col("updated_at"), col("received_at"))
    is_out_of_order = col("order_id").isNotNull() & (col("newest") > col("updated_at"))
    return annotated_df.groupBy("batch_no").agg(
        F.sum("copies").alias("delivered_rows"),
        F.count("*").alias("changes"),
        count_if(_is_late(late_after)).alias("late_changes"),
        count_if(lag < 0).alias("early_changes"),
        F.max(lag).alias("max_lag_micros"),
        count_if(is_out_of_order).alias("overtaken_changes"),
    )


def run_hourly_checks(
    order_changes: DataFrame, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Count null keys, invalid statuses and late changes by arrival hour.

    ``order_changes`` must already be deduplicated. Late changes alone do not fail the check.
    """
    conditions = {
        "changes": lit(True),
        "null_order_ids": col("order_id").isNull(),
        "null_customer_ids": col("customer_id").isNull(),
        "bad_statuses": violates_check(accepted_values("status", ORDER_STATUSES)),
        "late_changes": _is_late(late_after),
    }
    return merge_hourly_checks(
        order_changes.select(
            start_of_hour(col("received_at")).alias("hour_start"),
            *(
                when(condition, 1).otherwise(0).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )


def merge_hourly_checks(counts_df: DataFrame) -> DataFrame:
    """Sum partial counts into one row per hour, e.g. to add new changes to a stored report."""
    error_cols = ("null_order_ids", "null_customer_ids", "bad_statuses")
    sums = (
        F.sum(name).alias(name) for name in ("changes", *error_cols, "late_changes")
    )
    return (
        counts_df.groupBy("hour_start")
        .agg(*sums)
        .withColumn("passed", greatest(*error_cols) == 0)
    )


def check_daily_volume(
    df: DataFrame, date_col: str, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compare each day's row count with the trailing median, counting empty days as zero."""
    daily_counts_df = df.filter(col(date_col).isNotNull()).groupBy(date_col).count()
    date_range_df = daily_counts_df.agg(
        F.min(date_col).alias("first"), F.max(date_col).alias("last")
    )
    offset = explode(sequence(lit(0), datediff("last", "first"))).alias("offset")
    date_spine_df = date_range_df.select("first", offset).withColumn(
        date_col, date_add("first", "offset")
    )

    # Explode each daily count to the dates whose baseline includes it to avoid a global sort.
    exploded_df = daily_counts_df.withColumn(
        "ahead", explode(sequence(lit(0), lit(baseline_days)))
    )
    is_same_day = col("ahead") == 0
    count = col("count")
    trailing_counts_df = exploded_df.groupBy(
        date_add(date_col, "ahead").alias(date_col)
    ).agg(
        F.sum(when(is_same_day, count)).alias("own"),
        sort_array(collect_list(when(~is_same_day, count)), asc=False).alias("past"),
    )

    def nth_largest(index: int) -> Column:
        return coalesce(get("past", index), lit(0))

    row_count = coalesce("own", lit(0))
    median = (
        nth_largest((baseline_days - 1) // 2) + nth_largest(baseline_days // 2)
    ) / 2
    baseline = when(col("offset") >= baseline_days, median)
    status = (
        when(baseline.isNull(), "unknown")
        .when(row_count < baseline / VOLUME_FACTOR, "low")
        .when(row_count > baseline * VOLUME_FACTOR, "high")
        .otherwise("ok")
    )
    return date_spine_df.join(trailing_counts_df, date_col, "left").select(
        date_col,
        row_count.alias("row_count"),
        baseline.alias("baseline"),
        status.alias("verdict"),
    )
