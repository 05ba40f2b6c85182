"""Reporting marts over orders, sales and customers. Each job publishes its mart and returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martworks.models import reports
from martworks.sources.raw import read_source
from martworks.tables.warehouse import Warehouse


def _publish_mart(name: str, df: DataFrame, warehouse: Warehouse | None) -> DataFrame:
    return (warehouse or Warehouse.scratch(df.sparkSession)).publish(
        f"marts.{name}", df
    )


def region_monthly_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate orders by region, month and currency.

    Reports order, customer and cancellation counts and the total amount of completed orders.
    """
    df = reports.region_monthly_orders(
        read_source(spark, data_dir, "raw_orders"),
        read_source(spark, data_dir, "raw_customers"),
    )
    return _publish_mart("region_monthly_orders", df, warehouse)


def top_products_by_region(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    top: int = 10,
) -> DataFrame:
    """Return the ``top`` best-selling products per region and month, net of returns."""
    df = reports.top_products(read_source(spark, data_dir, "raw_sales"), top)
    return _publish_mart("top_products_by_region", df, warehouse)


def customer_overview(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return one row per customer found in any source, with region and order and sales metrics."""
    sources = ("raw_customers", "raw_orders", "raw_sales")
    df = reports.customer_overview(
        *(read_source(spark, data_dir, name) for name in sources)
    )
    return _publish_mart("customer_overview", df, warehouse)
