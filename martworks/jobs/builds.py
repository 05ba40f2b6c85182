"""Jobs that materialize a single model with its upstream dependencies and then test it.

Test failures are logged and recorded in the warehouse's run log, but tables are not rolled back.
"""

from __future__ import annotations

import dataclasses
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from martworks.functions.time import local_start_of_day, to_local_timestamp
from martworks.operators.combine import union_all
from martworks.plans.project import COHORT_PROJECT, STG_SALES, Project, skew_workload
from martworks.plans.runner import Run
from martworks.quality.consistency import reconcile
from martworks.quality.validation import validate_load
from martworks.session import WAREHOUSE_TIME_ZONE, local_time
from martworks.sources.raw import SALES_SCHEMA, read_source
from martworks.tables.warehouse import Warehouse


def _built(run: Run, model_name: str) -> DataFrame:
    run.store_and_test(model_name)
    return run.stored_rows(model_name)


def build_stg_raw_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage all customer rows unchanged, so the tests surface source data quality issues."""
    return _built(Run.over(spark, data_dir, warehouse), "stg_raw_customers")


def build_stg_raw_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage all order rows unchanged, so the tests surface source data quality issues."""
    return _built(Run.over(spark, data_dir, warehouse), "stg_raw_orders")


def build_stg_skewed_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    order_count: int | None = None,
) -> DataFrame:
    """Stage synthetic orders skewed 95% to one customer, matching the source count by default."""
    if order_count is None:
        order_count = read_source(spark, data_dir, "raw_orders").count()
    project = skew_workload(spark, order_count)
    return _built(
        Run.over(spark, data_dir, warehouse, project=project), "stg_raw_orders"
    )


def build_stg_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage all sales, rounding ``updated_at`` to millisecond precision."""
    return _built(Run.over(spark, data_dir, warehouse), "stg_sales")


def build_customer_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the mart of all orders, enriched with customer name, email and region where known."""
    return _built(Run.over(spark, data_dir, warehouse), "customer_orders")


def build_orders_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the mart of order counts and amounts per customer."""
    return _built(Run.over(spark, data_dir, warehouse), "orders")


def build_customer_cohorts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the monthly retention mart, with customers grouped into cohorts by first order."""
    return _built(
        Run.over(spark, data_dir, warehouse, project=COHORT_PROJECT), "customer_cohorts"
    )


def validate_staged_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    now: datetime | None = None,
    max_age: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Stage the sales, then validate the catalog table's schema, row count and freshness."""
    run = Run.over(spark, data_dir, warehouse)
    run.store("stg_sales")
    return validate_load(
        spark, run.table("stg_sales").name, SALES_SCHEMA, now or local_time(), max_age
    )


def quarantine_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine raw sales that fail their tests; return both valid and quarantined rows."""
    model = dataclasses.replace(
        STG_SALES, name="checked_sales", select=lambda sales: sales
    )
    run = Run.over(
        spark, data_dir, warehouse, project=Project([model]), quarantine=True
    )
    run.store(model.name)
    sales_df = union_all(
        [run.stored_rows(model.name), run.quarantine_table(model.name).read()]
    )
    return sales_df.withColumn("quarantined", col("failed_tests").isNotNull())


def reconcile_marts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize both marts and reconcile their order counts and amounts per customer."""
    run = Run.over(spark, data_dir, warehouse)
    run.store("orders", "customer_orders")
    return reconcile(run.stored_rows("orders"), run.stored_rows("customer_orders"))


def stamp_load_time(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Stage the orders with load time ``loaded_at`` (default: now) and return their local times.

    ``etl_at`` is stored as an absolute timestamp and converted only here, to avoid applying the
    time zone offset twice.
    """
    run = Run.over(spark, data_dir, warehouse, loaded_at=loaded_at)
    run.store("stg_raw_orders")
    day_start = local_start_of_day(col("order_date"), WAREHOUSE_TIME_ZONE)
    staged_df = run.table("stg_raw_orders").read()
    return staged_df.select(
        "order_id",
        "order_date",
        unix_seconds(day_start).alias("order_start_epoch"),
        unix_seconds("etl_at").alias("etl_epoch"),
        to_local_timestamp(col("etl_at"), WAREHOUSE_TIME_ZONE).alias("etl_local"),
    )
