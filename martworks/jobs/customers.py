"""Customer jobs: current records, change history and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martworks.models import customers
from martworks.operators.combine import union_all
from martworks.sources.raw import read_source
from martworks.tables.warehouse import Warehouse


def _read_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    source_names = ("raw_customers", "raw_customer_updates")
    return union_all(read_source(spark, data_dir, name) for name in source_names)


def latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per customer id, so joins to orders cannot fan out."""
    return customers.current_customers(read_source(spark, data_dir, "raw_customers"))


def customer_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the SCD Type 2 customer history, ordering late-arriving changes by event time."""
    history = customers.customer_history(_read_customer_history(spark, data_dir))
    return (warehouse or Warehouse.scratch(spark)).publish(
        "intermediate.customer_history", history
    )


def order_updates_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each order update to the customer record in effect at its update time."""
    updates_df = read_source(spark, data_dir, "raw_order_updates")
    return customers.join_customers_as_of(
        updates_df, _read_customer_history(spark, data_dir)
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that have ever shared an email address, directly or transitively."""
    return customers.resolve_customer_identities(
        _read_customer_history(spark, data_dir)
    )
