"""Read-only data quality checks on the sources and on previews of the models built from them."""

from __future__ import annotations

import functools
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from martworks.operators.checks import build_check_report
from martworks.operators.combine import union_all, union_with_labels
from martworks.plans.project import PROJECT
from martworks.quality import consistency, profiles, timeliness
from martworks.session import local_time
from martworks.sources.deliveries import FEED_KEYS
from martworks.sources.raw import ORDER_STATUSES, RAW_KEYS, read_source


def declared_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each declared test of every model."""
    source_reader = functools.partial(read_source, spark, data_dir)
    return union_all(
        build_check_report(PROJECT.preview(name, source_reader), name, model.checks)
        for name, model in PROJECT.models.items()
    )


def duplicate_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each raw table and report whether their rows conflict."""
    duplicates = {
        name: profiles.find_duplicate_keys(read_source(spark, data_dir, name), key)
        for name, key in RAW_KEYS.items()
    }
    return union_with_labels(duplicates, "table_name")


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values per raw column to show which tests it could pass."""
    stats = {
        name: profiles.profile_columns(read_source(spark, data_dir, name))
        for name in RAW_KEYS
    }
    return union_with_labels(stats, "table_name")


def check_status_values(
    spark: SparkSession, data_dir: str, accepted: tuple[str, ...] = ORDER_STATUSES
) -> DataFrame:
    """Find statuses outside ``accepted`` in the orders source and its change feed."""
    invalid_statuses = {
        name: profiles.find_invalid_statuses(
            read_source(spark, data_dir, name), accepted
        )
        for name in ("raw_orders", "raw_order_updates")
    }
    return union_with_labels(invalid_statuses, "table_name")


def check_sales_totals(
    spark: SparkSession, data_dir: str, tolerance: float = consistency.AMOUNT_TOLERANCE
) -> DataFrame:
    """Find sales whose total differs from quantity * unit price beyond floating-point tolerance."""
    return consistency.find_sales_total_mismatches(
        read_source(spark, data_dir, "raw_sales"), tolerance
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    warn_after: timedelta = timedelta(hours=12),
    error_after: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Report each source's row count and freshness as of ``now``, ignoring future-dated rows."""
    now = now or local_time()
    freshness_reports = {
        name: timeliness.check_freshness(
            read_source(spark, data_dir, name), now, warn_after, error_after
        )
        for name in (*RAW_KEYS, *FEED_KEYS)
    }
    return union_with_labels(freshness_reports, "table_name")


def orphan_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs missing from the customer source, with the batch that adds them, if any."""
    sources = ("raw_orders", "raw_sales", "raw_customers", "raw_customer_updates")
    return consistency.find_orphan_customers(
        *(read_source(spark, data_dir, name) for name in sources)
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders matching zero, one or multiple customer rows to predict the mart's row count."""
    return consistency.compute_join_fanout(
        read_source(spark, data_dir, "raw_orders"),
        read_source(spark, data_dir, "raw_customers"),
    )


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily sales counts with the preceding weeks to detect outages and duplicate loads."""
    return timeliness.check_daily_volume(
        read_source(spark, data_dir, "raw_sales"), "sale_date"
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late and out-of-order changes to orders to help choose a merge strategy."""
    return timeliness.summarize_delivery_lateness(
        read_source(spark, data_dir, "raw_order_updates")
    )


def key_skew_profile(
    spark: SparkSession,
    data_dir: str,
    hot_share: float = 0.5,
    hot_median_factor: float = 10.0,
) -> DataFrame:
    """Profile ``customer_id`` skew in the orders, flagging hot keys that would overload a task."""
    orders = read_source(spark, data_dir, "raw_orders")
    return profiles.profile_key_skew(
        orders, "customer_id", hot_share, hot_median_factor
    )
