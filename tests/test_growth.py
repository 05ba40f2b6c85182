"""Task size stays bounded as tables grow, and incremental cost scales with delivery size."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from martworks.models import marts
from martworks.operators.combine import create_literal_df
from martworks.operators.latest import latest_per_key
from martworks.plans import refresh
from martworks.plans.merging import DeliveryMerger
from martworks.sources.deliveries import Feed
from martworks.sources.raw import CUSTOMERS_SCHEMA, ORDERS_SCHEMA
from martworks.tables.versions import Layout
from tests.compare import assert_same_rows
from tests.plans import (
    largest_task_share,
    get_physical_plan,
    recorded_writes,
    shuffled_rows,
)

pytestmark = pytest.mark.usefixtures("in_small_tasks")


def generate_rows(spark, schema, count, **column_exprs):
    """Generate rows of ``schema`` from SQL expressions over ``id``; other columns are null."""
    columns = (
        expr(column_exprs.get(c.name, "NULL")).cast(c.dataType).alias(c.name)
        for c in schema
    )
    return spark.range(count).select(*columns)


@pytest.fixture
def merge_changelog(spark, warehouse):
    """Return a function that merges three deliveries into 5,000 orders with a commit callback."""
    changes = [
        (1, 1, "1", "2", 7.0, False),
        (2, 1, "2", None, None, True),
        (3, 1, "never stored", None, None, True),
        (4, 2, "1", None, 8.0, None),
        (5, 2, "2", "9", 1.0, False),
        (6, 3, "1", None, None, True),
        (7, 3, "3", "4", None, False),
    ]
    schema = "change_id long, batch_no int, order_id string, customer_id string, amount double"
    initial_df = generate_rows(
        spark, ORDERS_SCHEMA, 5000, order_id="id", customer_id="id", amount="id"
    )
    initial_df = initial_df.withColumn("is_deleted", lit(False))
    changes_df = create_literal_df(spark, changes, f"{schema}, is_deleted boolean")
    feed = Feed.of(
        changes_df.unionByName(initial_df.limit(0), True), "orders", "order_id"
    )
    table = warehouse.table(
        "staging.orders", Layout(["order_id"], deleted_when="is_deleted")
    )
    return lambda after_commit: DeliveryMerger(table, initial_df.columns).merge_all(
        feed, initial_df, lambda: after_commit(table)
    )


def count_base_scans(table, written_dfs):
    base_dir = table.live().parts[0].folder.rpartition("/")[2]
    return sum(any(base_dir in path for path in df.inputFiles()) for df in written_dfs)


def test_incremental_totals_refresh_scans_orders_once_across_deliveries(
    warehouse, merge_changelog
):
    mart = warehouse.table("marts.totals", refresh.TOTALS_LAYOUT)
    scan_counts = []

    def refresh_and_compare(orders):
        with recorded_writes() as written_dfs:
            refresh.refresh_order_totals(mart, orders)
        scan_counts.append(count_base_scans(orders, written_dfs))
        expected_df = marts.orders(orders.read()).drop("max_order_seq")
        assert_same_rows(mart.read().select(*expected_df.columns), expected_df)

    merge_changelog(refresh_and_compare)
    assert scan_counts == [1, 1, 0, 0]


def test_incremental_enrichment_processes_only_changed_orders_and_their_customers(
    spark, warehouse, merge_changelog
):
    mart = warehouse.table("marts.enriched", refresh.ENRICHED_BY_ORDER_LAYOUT)
    writes = []
    customers_df = generate_rows(
        spark, CUSTOMERS_SCHEMA, 5000, customer_id="id div 2", customer_name="id"
    )

    def refresh_mart(orders):
        with recorded_writes() as written_dfs:
            refresh.refresh_changed_orders(mart, orders, customers_df, "unchanged")
        writes.append(written_dfs)

    merge_changelog(refresh_mart)
    orders = warehouse.table("staging.orders")
    expected_df = marts.customer_orders(orders.read(), customers_df)
    assert_same_rows(mart.read().drop("is_deleted"), expected_df)
    assert [count_base_scans(orders, written_dfs) for written_dfs in writes] == [
        1,
        0,
        0,
        0,
    ]
    assert sum(map(shuffled_rows, writes[-1])) < 50


def test_large_table_enrichment_and_write_scale_beyond_session_partitions(
    spark, warehouse
):
    orders_df = generate_rows(
        spark, ORDERS_SCHEMA, 8000, order_id="id", customer_id="if(id % 2 = 0, 0, id)"
    )
    enriched_df = marts.customer_orders(
        orders_df, generate_rows(spark, CUSTOMERS_SCHEMA, 100, customer_id="id")
    )
    assert largest_task_share(enriched_df) < 0.15
    table = warehouse.table("marts.enriched", Layout(["order_id"]))
    assert table.replace(enriched_df).parts[0].buckets >= 32
    assert table.read().count() == 8000


@pytest.mark.parametrize("count", [4000, 16_000])
def test_latest_per_key_sorts_once_with_bounded_task_size(spark, count):
    df = spark.range(count).selectExpr("id div 2 AS key", "id")
    latest_df = latest_per_key(df, ["key"], ["id"])
    assert get_physical_plan(latest_df).count("Sort ") == 1
    assert largest_task_share(latest_df) * count < 400
    assert_same_rows(latest_df, df.filter("id % 2 = 1"))


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_latest_per_key_reduces_hot_key_before_shuffle_on_large_table(spark, hot):
    df = spark.range(8000).selectExpr(f"if(id < 7900, {hot}, id) AS key", "id")
    latest_df = latest_per_key(df, ["key"], ["id"])
    assert_same_rows(latest_df, df.filter("id >= 7899"))
    assert shuffled_rows(latest_df) < 250


def test_version_read_skips_base_sort_and_distributes_changes_across_tasks(
    spark, warehouse
):
    def create_state_df(count, state):
        return spark.range(count).selectExpr(
            "md5(string(id)) AS key", f"{state} AS state"
        )

    table = warehouse.table("staging.t", Layout(["key"]))
    table.replace(table.write_base(create_state_df(4000, 0), min_buckets=32))
    _, previous_version, _ = (
        table.merge(create_state_df(600 // state, state)) for state in (1, 2, 3)
    )
    assert get_physical_plan(table.read(previous_version)).count("Sort ") == 1
    assert largest_task_share(table.read(previous_version).filter("state > 0")) < 0.15
    assert_same_rows(
        table.read(previous_version),
        create_state_df(4000, "int(id < 600) + int(id < 300)"),
    )
    per_key_df = (
        spark.table(table.name).groupBy("key").agg(F.sum("state").alias("state"))
    )
    assert_same_rows(
        per_key_df,
        create_state_df(4000, "bigint(id < 600) + int(id < 300) + int(id < 200)"),
    )


def test_reading_refreshed_mart_shuffles_only_orders_of_changed_customers(
    spark, warehouse
):
    def create_enriched_df(name_expr):
        id_exprs = (
            "nullif(id % 500, 0) AS customer_id",
            "nullif(id div 1000, 0) AS order_id",
        )
        return spark.range(5000).selectExpr(
            *id_exprs, "id AS amount", f"{name_expr} AS name"
        )

    mart = warehouse.table("marts.enriched", refresh.ENRICHED_LAYOUT)
    mart.replace(create_enriched_df("'first'"))
    mart.merge(
        create_enriched_df("'second'").filter("customer_id IS NULL OR customer_id < 10")
    )
    mart.merge(create_enriched_df("'third'").filter("customer_id = 1"))
    expected_df = create_enriched_df(
        "if(id % 500 = 1, 'third', if(id % 500 < 10, 'second', 'first'))"
    )
    assert_same_rows(mart.read(), expected_df)
    assert_same_rows(spark.table(mart.name), expected_df)
    assert shuffled_rows(mart.read()) < 300
