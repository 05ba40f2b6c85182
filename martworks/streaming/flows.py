"""The continuous jobs. Each returns a writer, for the caller to give a trigger and start.

No row may be dropped for being late, so no watermark could ever clear streaming state. The jobs
therefore keep none: what they have to remember is in their own tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from martworks.models import marts, staging
from martworks.operators.pruning import prefilter_by_keys
from martworks.plans.merging import LATEST_UPDATE_ORDER, DeliveryMerger
from martworks.quality.timeliness import merge_hourly_checks, run_hourly_checks
from martworks.sources.raw import ORDERS_SCHEMA
from martworks.streaming.sinks import build_table_writer
from martworks.tables.changes import read_appended_rows
from martworks.tables.table import Table
from martworks.tables.versions import Layout
from martworks.tables.warehouse import Warehouse

SALES_TABLE = "staging.stg_sales"
CURRENT_ORDERS_TABLE = "staging.streamed_orders"
ENRICHED_CHANGES_TABLE = "marts.customer_order_changes"
ORDER_TOTALS_TABLE = "marts.streamed_order_totals"
ORDER_CHANGES_TABLE = "staging.order_changes"
HOURLY_CHECKS_TABLE = "marts.hourly_order_checks"


def stage_sales(sales: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each sale to the staging table, as the batch model would store it."""
    return build_table_writer(sales, warehouse.table(SALES_TABLE), staging.stg_sales)


def merge_orders(order_changes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Keep each order's most recently updated change, in whatever order the changes arrive."""
    table = warehouse.table(CURRENT_ORDERS_TABLE, Layout(key=("order_id",)))
    merger = DeliveryMerger(
        table, [*ORDERS_SCHEMA.names, "change_id"], precedence=LATEST_UPDATE_ORDER
    )
    return build_table_writer(order_changes, table, merger.winning_changes)


def enrich_orders(
    order_changes: DataFrame, warehouse: Warehouse, customers: DataFrame | None = None
) -> DataStreamWriter:
    """Append each change once with its customer's details, by default the live raw customers'."""
    table = warehouse.table(ENRICHED_CHANGES_TABLE)

    def enriched(rows: DataFrame) -> DataFrame:
        known = warehouse.read("raw.raw_customers") if customers is None else customers
        joined = marts.with_customer_details(
            deduplicate_new_changes(rows, table), known, keyed_like=rows
        )
        return joined.select("change_id", *marts.ENRICHED_COLUMNS)

    return build_table_writer(order_changes, table, enriched)


def total_orders(orders: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Add each increment's orders to the stored totals of their customers, and of no others."""
    table = warehouse.table(
        ORDER_TOTALS_TABLE, Layout(key=("customer_id",), null_is_key=True)
    )

    def totals(rows: DataFrame) -> DataFrame:
        return marts.add_orders_to_totals(
            table.look_up(rows) if table.exists() else None, rows
        )

    return build_table_writer(orders, table, totals)


def check_hourly(order_changes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Stage each change once, and add the newly staged ones to the hourly report."""
    staged = warehouse.table(ORDER_CHANGES_TABLE)
    report = warehouse.table(HOURLY_CHECKS_TABLE)

    def update_report() -> None:
        reflected = report.note("source_version", 0)
        source = staged.current()
        if reflected < source.number:
            hours = run_hourly_checks(read_appended_rows(staged, reflected, source))
            if report.exists():
                hours = merge_hourly_checks(hours.unionByName(report.read()))
            report.replace(hours, {"source_version": source.number})

    return build_table_writer(
        order_changes,
        staged,
        lambda rows: deduplicate_new_changes(rows, staged),
        update_report,
    )


def deduplicate_new_changes(changes: DataFrame, table: Table) -> DataFrame:
    """One row for each ``change_id`` that ``table`` does not hold yet.

    Many copies of one change shrink to one per task before the shuffle. Ids rise with arrival, so
    most lie above all stored ones and pass straight through. Only the others are looked up, and
    however old they are, the rest of the history is not shuffled.
    """
    distinct = changes.distinct()
    change_id = col("change_id")
    if not table.exists():
        return distinct
    (first_offered,) = changes.agg(F.min(change_id)).first()
    stored = table.read().select(change_id).filter(change_id >= lit(first_offered))
    (last_stored,) = stored.agg(F.max(change_id)).first()
    if last_stored is None:
        return distinct
    seen = prefilter_by_keys(
        stored, changes.filter(change_id <= last_stored), ["change_id"]
    )
    return distinct.join(seen.distinct(), "change_id", "anti")


@dataclass(frozen=True)
class Flow:
    """A continuous job: the source whose files it follows and the table that it keeps current."""

    source: str
    table: str
    writer: Callable[..., DataStreamWriter]


FLOWS = {
    "stage_sales": Flow("raw_sales", SALES_TABLE, stage_sales),
    "merge_orders": Flow("raw_order_updates", CURRENT_ORDERS_TABLE, merge_orders),
    "enrich_orders": Flow("raw_order_updates", ENRICHED_CHANGES_TABLE, enrich_orders),
    "total_orders": Flow("raw_orders", ORDER_TOTALS_TABLE, total_orders),
    "check_hourly": Flow("raw_order_updates", HOURLY_CHECKS_TABLE, check_hourly),
}
