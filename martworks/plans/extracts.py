"""Timestamped CSV extracts for partners."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from martworks.files import HadoopFileSystem
from martworks.operators.combine import union_with_labels
from martworks.session import map_in_parallel
from martworks.sources.csv_files import read_csv, write_csv
from martworks.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

# Extracts are named like orders_20260101_063000.csv.
STAMP_FORMAT = "%Y%m%d_%H%M%S"
# Marts to extract, mapped to the control total column partners use to verify the delivery.
CONTROL_COLUMNS = {"orders": "total_amount", "customer_orders": "amount"}


@dataclass(frozen=True)
class Extract:
    """An exported table: a directory of CSV files and the schema needed to read them."""

    name: str
    file_name: str
    path: str
    schema: StructType


def write_extracts(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    timestamp: datetime,
    outbound_dir: str | None = None,
) -> list[Extract]:
    """Write each table as a directory of CSV files, all with the same timestamp.

    ``outbound_dir`` defaults to ``_outbound`` in the warehouse. Extracts are written to hidden
    staging paths and renamed once all writes finish. Extracts already at their final path are
    complete and are skipped, so an interrupted delivery can be retried with the same timestamp.
    """
    output_dir = outbound_dir or f"{warehouse.root}/_outbound"
    fs = HadoopFileSystem(warehouse.spark, output_dir)

    def plan_extract(name: str) -> Extract:
        file_name = f"{name}_{timestamp.strftime(STAMP_FORMAT)}.csv"
        return Extract(
            name, file_name, f"{output_dir}/{file_name}", tables[name].schema
        )

    def stage_extract(extract: Extract) -> str:
        staging_path = f"{output_dir}/.{uuid.uuid4().hex}"
        write_csv(tables[extract.name], staging_path)
        return staging_path

    extracts = list(map(plan_extract, tables))
    missing = [extract for extract in extracts if not fs.exists(extract.path)]
    for extract, staging_path in zip(
        missing, map_in_parallel(warehouse.spark, stage_extract, missing)
    ):
        fs.move(staging_path, extract.path)
    paths = ", ".join(extract.path for extract in extracts)
    log.info(
        "wrote %d extracts stamped %s: %s", len(extracts), timestamp.isoformat(), paths
    )
    return extracts


def read_extract(spark: SparkSession, extract: Extract) -> DataFrame:
    """Read an extract back from its CSV files, as a consumer would."""
    return read_csv(spark, extract.path, extract.schema)


def deliver_marts(
    warehouse: Warehouse, timestamp: datetime, outbound_dir: str | None = None
) -> DataFrame:
    """Export both stored marts and return a manifest computed from the written files."""
    marts = {name: warehouse.read(f"marts.{name}") for name in CONTROL_COLUMNS}
    control_totals = {
        extract.name: read_extract(warehouse.spark, extract).agg(
            lit(extract.file_name).alias("file_name"),
            count("*").alias("row_count"),
            F.sum(CONTROL_COLUMNS[extract.name]).alias("amount_sum"),
        )
        for extract in write_extracts(warehouse, marts, timestamp, outbound_dir)
    }
    return union_with_labels(control_totals, "mart")
