"""CSV exports of the marts for a partner, timestamped with the current time by default."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martworks.plans.extracts import (
    CONTROL_COLUMNS,
    deliver_marts,
    read_extract,
    write_extracts,
)
from martworks.plans.runner import Run
from martworks.session import local_time
from martworks.tables.warehouse import Warehouse


def export_marts_to_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    stamp: datetime | None = None,
    outbound_dir: str | None = None,
) -> DataFrame:
    """Materialize and export both marts, and return a manifest computed from the written files."""
    run = Run.over(spark, data_dir, warehouse)
    run.store(*CONTROL_COLUMNS)
    return deliver_marts(run.warehouse, stamp or local_time(), outbound_dir)


def export_customer_orders_read_back(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    stamp: datetime | None = None,
    outbound_dir: str | None = None,
) -> DataFrame:
    """Export the enriched orders directly from the sources, then read the CSV back."""
    run = Run.over(spark, data_dir, warehouse)
    marts = {"customer_orders": run.project.preview("customer_orders", run.sources)}
    (extract,) = write_extracts(
        run.warehouse, marts, stamp or local_time(), outbound_dir
    )
    return read_extract(spark, extract)
