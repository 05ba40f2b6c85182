"""Jobs that incrementally update the orders table and its downstream marts from change batches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martworks.models.customers import current_customers
from martworks.models.orders import current_orders
from martworks.operators.checks import not_null, unique
from martworks.operators.combine import create_literal_df, union_with_labels
from martworks.operators.diff import diff_rows
from martworks.plans import merging, refresh
from martworks.plans.high_water_mark import IncrementalLoad, load_above_mark
from martworks.plans.merging import MergeResult, DeliveryMerger
from martworks.plans.project import PROJECT
from martworks.plans.results import raise_on_failure, run_tests
from martworks.session import map_in_parallel, run_in_parallel
from martworks.sources.deliveries import Feed, read_feed
from martworks.sources.raw import (
    CUSTOMERS_SCHEMA,
    ORDERS_SCHEMA,
    read_source,
    source_fingerprint,
)
from martworks.tables.changes import read_before_and_after_rows
from martworks.tables.table import Table
from martworks.tables.versions import Layout, Version
from martworks.tables.warehouse import Warehouse

ORDER_LAYOUT = Layout(key=("order_id",))
ORDER_LAYOUT_WITH_DELETES = Layout(key=("order_id",), deleted_when="is_deleted")
ORDER_TABLE = "staging.current_orders"
TOTALS_COLUMNS = ("customer_id", "order_count", "total_amount", "avg_amount")


def _read_order_feed(spark: SparkSession, data_dir: str) -> Feed:
    return read_feed(spark, data_dir, "raw_order_updates")


def _read_initial_orders(
    spark: SparkSession, data_dir: str, **null_columns: str
) -> DataFrame:
    """Read the deduplicated source orders, adding null columns of the given names and types."""
    orders = current_orders(read_source(spark, data_dir, "raw_orders"))
    return orders.withColumns(
        {name: lit(None).cast(t) for name, t in null_columns.items()}
    )


def _count_rows_by_version(table: Table, versions: list[Version]) -> list[int]:
    return map_in_parallel(
        table.spark, lambda version: table.read(version).count(), versions
    )


def _validate_order_key(table: Table) -> None:
    """Raise if the current table version has a null or duplicate ``order_id``."""
    result = run_tests(
        table.read(), table.name, [not_null("order_id"), unique("order_id")]
    )
    result.report()
    raise_on_failure([result])


def _build_merged_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> Table:
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table(ORDER_TABLE, ORDER_LAYOUT)
    merger = DeliveryMerger(
        table, ORDERS_SCHEMA.names, keyless=warehouse.table(f"{ORDER_TABLE}_keyless")
    )
    merger.merge_all(
        _read_order_feed(spark, data_dir), _read_initial_orders(spark, data_dir)
    )
    return table


def merge_order_updates(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each batch into the orders table, overwriting all columns of matched rows."""
    table = _build_merged_orders(spark, data_dir, warehouse)
    _validate_order_key(table)
    return table.read()


def read_earlier_order_version(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: int = 3,
) -> DataFrame:
    """Merge all batches, then return the snapshot of the orders table after batch ``as_of``."""
    table = _build_merged_orders(spark, data_dir, warehouse)
    return table.read(merging.version_after_batch(table, as_of))


def diff_order_versions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge all batches, then return the orders inserted or updated since the first version."""
    table = _build_merged_orders(spark, data_dir, warehouse)
    old_df, new_df = read_before_and_after_rows(
        table, table.version(1), table.current()
    )
    return diff_rows(old_df, new_df, ["order_id"]).select(
        "order_id",
        "change_kind",
        "changed_columns",
        col("old.status").alias("old_status"),
        col("new.status").alias("new_status"),
        col("old.amount").alias("old_amount"),
        col("new.amount").alias("new_amount"),
    )


def merge_newest_wins(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each batch into the orders table, keeping the latest record by ``updated_at``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table("staging.newest_orders", ORDER_LAYOUT)
    null_key_table = warehouse.table("staging.newest_orders_keyless")
    DeliveryMerger(
        table,
        [*ORDERS_SCHEMA.names, "change_id"],
        null_key_table,
        merging.LATEST_UPDATE_ORDER,
    ).merge_all(
        _read_order_feed(spark, data_dir),
        _read_initial_orders(spark, data_dir, change_id="bigint"),
    )
    return table.read()


def merge_strict_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge only batches with no null or duplicate ``order_id``; log violations in the rest."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table("staging.strictly_merged_orders", ORDER_LAYOUT)
    valid_feed, _ = merging.validate_delivery_keys(_read_order_feed(spark, data_dir))
    merger = DeliveryMerger(
        table, [*ORDERS_SCHEMA.names, col("batch_no").alias("last_batch_no")]
    )
    merger.merge_all(
        valid_feed, _read_initial_orders(spark, data_dir, last_batch_no="int")
    )
    return table.read()


def merge_first_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build an orders table from the change feed alone and return merge metrics per batch."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table("staging.delivered_orders", ORDER_LAYOUT)
    merges = DeliveryMerger(table, ORDERS_SCHEMA.names).merge_all(
        _read_order_feed(spark, data_dir)
    )
    merge_metrics, row_counts = run_in_parallel(
        spark,
        lambda: merging.compute_merge_metrics(table, merges),
        lambda: _count_rows_by_version(table, [merge.after for merge in merges]),
    )

    def to_report_row(
        merge: MergeResult, metrics: tuple[int, int, int], row_count: int
    ) -> tuple:
        run_kind = "merge" if merge.before else "create"
        return (
            merge.delivery.batch_no,
            run_kind,
            *metrics,
            merge.delivery.null_key_rows,
            row_count,
        )

    return create_literal_df(
        spark,
        map(to_report_row, merges, merge_metrics, row_counts),
        "batch_no int, run_kind string, inserted bigint, changed bigint, unchanged bigint, "
        "null_key_rows bigint, table_rows bigint",
    )


def load_above_high_water_mark(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    look_back: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Load each batch using an ``updated_at`` high-water mark and count the late changes missed."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table("staging.orders_by_update_time", ORDER_LAYOUT)
    loads = load_above_mark(
        DeliveryMerger(table, ORDERS_SCHEMA.names),
        _read_order_feed(spark, data_dir),
        look_back,
    )
    row_counts = _count_rows_by_version(table, [load.version for load in loads])

    def to_report_row(load: IncrementalLoad, row_count: int) -> tuple:
        return (load.batch_no, load.mark, load.taken, load.missed, row_count)

    return create_literal_df(
        spark,
        map(to_report_row, loads, row_counts),
        "batch_no int, mark timestamp_ntz, taken bigint, missed bigint, table_rows bigint",
    )


def merge_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_after: int = 3
) -> DataFrame:
    """Simulate a crash between a merge's write and its commit, then resume merging.

    Each order's ``merge_count`` reveals whether a batch was applied twice or skipped.
    """
    warehouse = Warehouse.scratch(spark)
    feed = _read_order_feed(spark, data_dir)
    columns = [*ORDERS_SCHEMA.names, col("batch_no").alias("last_batch_no")]

    merger = DeliveryMerger(
        warehouse.table("staging.counted_orders", ORDER_LAYOUT), columns
    )
    merging.merge_and_count(
        merger, feed.only(lambda delivery: delivery.batch_no <= stop_after)
    )
    if pending := merger.pending(feed).deliveries:
        merging.write_draft_with_merge_count(
            merger, feed.rows_of(pending[0]), merger.table.current()
        )

    resumed_merger = DeliveryMerger(
        warehouse.table("staging.counted_orders", ORDER_LAYOUT), columns
    )
    merging.merge_and_count(resumed_merger, feed)
    return resumed_merger.table.read()


def refresh_orders_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge each batch into the orders table and refresh the totals of affected customers."""
    warehouse = warehouse or Warehouse.scratch(spark)
    orders = warehouse.table(ORDER_TABLE, ORDER_LAYOUT)
    mart = warehouse.table("marts.current_order_totals", refresh.TOTALS_LAYOUT)
    merger = DeliveryMerger(
        orders, ORDERS_SCHEMA.names, keyless=warehouse.table(f"{ORDER_TABLE}_keyless")
    )
    with mart.registering_once():
        merger.merge_all(
            _read_order_feed(spark, data_dir),
            _read_initial_orders(spark, data_dir),
            after_commit=lambda: refresh.refresh_order_totals(mart, orders),
        )
    return mart.read().select(*TOTALS_COLUMNS)


def refresh_customer_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge each batch into the customers table and re-enrich the orders of changed customers."""
    warehouse = warehouse or Warehouse.scratch(spark)
    orders = read_source(spark, data_dir, "raw_orders")
    orders_fingerprint = source_fingerprint(spark, data_dir, "raw_orders")
    customers = warehouse.table(
        "staging.current_customers", Layout(key=("customer_id",))
    )
    mart = warehouse.table("marts.current_customer_orders", refresh.ENRICHED_LAYOUT)
    initial_df = current_customers(read_source(spark, data_dir, "raw_customers")).drop(
        "source_rows"
    )
    feed = read_feed(spark, data_dir, "raw_customer_updates")
    with mart.registering_once():
        DeliveryMerger(customers, CUSTOMERS_SCHEMA.names).merge_all(
            feed,
            initial_df,
            lambda: refresh.refresh_enriched_orders(
                mart, customers, orders, orders_fingerprint
            ),
        )
    return mart.read()


def merge_with_deletes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge an order change feed that includes deletes, refreshing both marts after each batch.

    Returns the union of both marts, labelled by the ``mart`` column. Test failures are logged but
    do not fail the job.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    orders = warehouse.table("staging.remaining_orders", ORDER_LAYOUT_WITH_DELETES)
    enriched = warehouse.table(
        "marts.remaining_customer_orders", refresh.ENRICHED_BY_ORDER_LAYOUT
    )
    totals = warehouse.table("marts.remaining_order_totals", refresh.TOTALS_LAYOUT)
    customers = read_source(spark, data_dir, "raw_customers")
    customers_fingerprint = source_fingerprint(spark, data_dir, "raw_customers")

    def refresh_marts() -> None:
        run_in_parallel(
            spark,
            lambda: refresh.refresh_changed_orders(
                enriched, orders, customers, customers_fingerprint
            ),
            lambda: refresh.refresh_order_totals(totals, orders),
        )

    null_key_table = warehouse.table("staging.remaining_orders_keyless")
    feed = read_feed(spark, data_dir, "raw_order_changelog")
    with enriched.registering_once(), totals.registering_once():
        DeliveryMerger(
            orders, [*ORDERS_SCHEMA.names, "is_deleted"], null_key_table
        ).merge_all(
            feed,
            _read_initial_orders(spark, data_dir, is_deleted="boolean"),
            refresh_marts,
        )

    marts = {"customer_orders": enriched.read().drop("is_deleted")}
    marts["orders"] = totals.read().select(*TOTALS_COLUMNS)
    for (model, df), table in zip(marts.items(), (enriched, totals)):
        run_tests(df, table.name, PROJECT.model(model).checks).report()
    return union_with_labels(marts, "mart")
