"""Staging models. No source rows are dropped, so data quality tests see the data as ingested."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martworks.functions.time import to_nearest_millisecond
from martworks.sources.raw import CUSTOMERS_SCHEMA, ORDERS_SCHEMA, SALES_SCHEMA


def stg_raw_orders(raw_orders: DataFrame) -> DataFrame:
    """Select the orders schema columns, keeping every source row."""
    return raw_orders.select(*ORDERS_SCHEMA.names)


def stg_raw_customers(raw_customers: DataFrame) -> DataFrame:
    """Select the customers schema columns, keeping every source row."""
    return raw_customers.select(*CUSTOMERS_SCHEMA.names)


def stg_sales(raw_sales: DataFrame) -> DataFrame:
    """Stage sales with ``updated_at`` rounded to milliseconds. Also supports streaming input."""
    return raw_sales.select(*SALES_SCHEMA.names).withColumn(
        "updated_at", to_nearest_millisecond(col("updated_at"))
    )
