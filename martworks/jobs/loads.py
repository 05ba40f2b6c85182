"""Jobs that load, overwrite and compact tables with no merge key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from martworks.models import marts
from martworks.operators.combine import create_literal_df, union_with_labels
from martworks.plans import raw_layer
from martworks.plans.project import ORDER_CHECKS
from martworks.plans.publishing import PublishResult, publish_passing_deliveries
from martworks.quality.profiles import build_column_inventory
from martworks.session import map_in_parallel
from martworks.sources.deliveries import read_feed
from martworks.sources.raw import ORDERS_SCHEMA, read_source
from martworks.tables.compaction import TARGET_FILE_BYTES, compact
from martworks.tables.warehouse import Warehouse


def load_raw_layer(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Initialize the layers, load the sources into the raw tables, and profile each column.

    Each file is ingested once, so a rerun loads only new files.
    """
    tables = raw_layer.initialize_warehouse(warehouse or Warehouse.scratch(spark))
    map_in_parallel(
        spark,
        lambda name: raw_layer.append_source(tables[name], data_dir, name),
        tables,
    )
    inventories = {
        f"raw.{name}": build_column_inventory(table.read())
        for name, table in tables.items()
    }
    return union_with_labels(inventories, "table_name")


def append_order_deliveries(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append every batch to the raw orders, replaying the last one to simulate a retry."""
    table = (warehouse or Warehouse.scratch(spark)).table("raw.raw_orders")
    feed = read_feed(spark, data_dir, "raw_order_updates")
    raw_layer.append_source(table, data_dir, "raw_orders")
    raw_layer.append_deliveries(table, feed)
    raw_layer.append_deliveries(
        table, feed.only(lambda batch: batch is feed.deliveries[-1])
    )
    return table.read()


def rebuild_and_swap(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the per-customer mart, rebuild it with the updates added, and return both versions."""
    table = (warehouse or Warehouse.scratch(spark)).table("marts.order_totals")
    orders_df = read_source(spark, data_dir, "raw_orders")
    updates_df = read_source(spark, data_dir, "raw_order_updates").select(
        *ORDERS_SCHEMA.names
    )
    previous_version = table.replace(marts.orders(orders_df))
    table.replace(marts.orders(orders_df.unionByName(updates_df)))
    versions = {1: table.read(previous_version), 2: spark.table(table.name)}
    return union_with_labels(versions, "version_no").select(
        "version_no", "customer_id", "order_count", "total_amount"
    )


def publish_only_if_tests_pass(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Keep the latest batch that passes its tests published, and report on each candidate batch."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "staging.latest_order_delivery"
    )
    feed = read_feed(spark, data_dir, "raw_order_updates")

    def to_report_row(candidate: PublishResult) -> tuple:
        result, live = candidate.result, candidate.live
        null_orders, duplicate_orders, null_customers = (
            check.failures for check in result.checks
        )
        live_stats = (
            (live.notes["batch_no"], table.read(live).count()) if live else (None, None)
        )
        failure_counts = (null_orders, null_customers, duplicate_orders)
        return (
            candidate.batch_no,
            result.row_count,
            *failure_counts,
            result.succeeded,
            *live_stats,
        )

    return create_literal_df(
        spark,
        map_in_parallel(
            spark, to_report_row, publish_passing_deliveries(table, feed, ORDER_CHECKS)
        ),
        "batch_no int, candidate_rows bigint, null_order_ids bigint, null_customer_ids bigint, "
        "repeated_order_ids bigint, published boolean, live_batch_no int, live_rows bigint",
    )


def compact_order_files(
    spark: SparkSession, data_dir: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Append the order updates to a scratch table day by day, then compact the small files."""
    table = Warehouse.scratch(spark).table("raw.raw_order_updates")
    updates_df = read_source(spark, data_dir, "raw_order_updates")
    with_day_df = updates_df.withColumn(
        "day", unix_date(col("received_at").cast("date"))
    )
    days = sorted(row.day for row in with_day_df.select("day").distinct().collect())
    with table.registering_once():
        table.create(updates_df.schema)
        for staged_write in table.write_drafts(with_day_df, "day", days):
            table.append(staged_write)
    compact(table, target_file_bytes)
    return table.read()
