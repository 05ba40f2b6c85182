"""Monthly cohort retention, with customers grouped by the month of their first order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, months_between, trunc

# Sentinel value that source systems use for an unknown order date.
PLACEHOLDER_DATE = date(1970, 1, 1)


def customer_months(staged_orders: DataFrame) -> DataFrame:
    """Return one row per non-null customer id and month with an order of any status."""
    valid_orders = staged_orders.dropna(subset="customer_id").filter(
        col("order_date") != PLACEHOLDER_DATE
    )
    month = trunc("order_date", "month").alias("activity_month")
    return valid_orders.select("customer_id", month).distinct()


def customer_cohorts(months: DataFrame) -> DataFrame:
    """Compute active customer counts and retention per cohort and activity month.

    Each customer and each cohort has at most one row per month, so neither window has a hot key.
    """
    first_month = F.min("activity_month").over(Window.partitionBy("customer_id"))
    active_counts = (
        months.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "activity_month")
        .agg(count("*").alias("active_customers"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active_counts.select(
        "cohort_month",
        "activity_month",
        months_between("activity_month", "cohort_month")
        .cast("int")
        .alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
    )
