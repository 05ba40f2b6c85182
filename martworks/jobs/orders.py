"""Order sequence and percentile jobs, exact even for skewed customers too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martworks.models import orders
from martworks.sources.raw import read_source


def order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders by date, then amount."""
    return orders.order_sequence(read_source(spark, data_dir, "raw_orders"))


def customer_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's running total and days since their previous order to each order."""
    return orders.running_totals(read_source(spark, data_dir, "raw_orders"))


def customer_amount_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 90th percentile order amount per customer and currency."""
    return orders.amount_medians(read_source(spark, data_dir, "raw_orders"))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions in the change feed and compute their average duration."""
    return orders.status_transitions(read_source(spark, data_dir, "raw_order_updates"))
