"""Incremental refreshes share scans across a series of merges and keep each mart version correct."""

import math
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from martworks.models import marts
from martworks.operators.combine import create_literal_df, union_all
from martworks.plans import refresh
from martworks.plans.merging import DeliveryMerger
from martworks.session import using
from martworks.sources.deliveries import Feed
from martworks.sources.raw import CUSTOMERS_SCHEMA, ORDERS_SCHEMA
from martworks.tables.compaction import compact
from martworks.tables.versions import Layout
from tests.compare import assert_same_rows
from tests.plans import get_physical_plan, recorded_writes
from tests.settings import LARGE_TABLE_SETTINGS, SMALL_TASK_SETTINGS

# All orders and customers in this module are synthetic test data.
CUSTOMER_COLUMNS = "customer_id string, customer_name string"
ORDER_COLUMNS = "order_id string, customer_id string, amount double, is_deleted boolean"
INITIAL_ORDERS = [
    ("a", "x", 1.0, None),
    ("b", "y", 2.5, None),
    ("c", None, None, None),
    ("untouched", "quiet", 4.0, None),
]
ORDER_BATCHES = (
    [
        ("a", "z", 9.0, False),
        ("a", "y", 3.0, False),
        ("b", "z", 8.0, True),
        ("?", "x", 1.0, True),
    ],
    [(None, "x", 5.0, False)],
    [("a", None, None, None), ("b", "x", 6.0, False), ("", "", 0.1, False)],
    [("a", None, None, True), ("b", "x", 6.0, False), ("c", "y", 7.0, False)],
)


@pytest.fixture(
    params=[{}, LARGE_TABLE_SETTINGS | SMALL_TASK_SETTINGS], ids=["small", "large"]
)
def at_any_size(spark, request):
    with using(spark, request.param):
        yield


def create_null_padded_df(spark, rows, input_schema, target_schema):
    """Create a DataFrame from ``rows``, filling missing ``target_schema`` columns with nulls."""
    return union_all(
        [
            create_literal_df(spark, [], target_schema),
            create_literal_df(spark, rows, input_schema),
        ]
    )


def merge_batches(
    table, initial_data, batches, input_schema, target_schema, after_commit
):
    """Merge ``batches`` with every change duplicated; return the writes of each ``after_commit``."""
    changes = (
        (batch_no, *row)
        for batch_no, batch in enumerate(batches, start=1)
        for row in batch
    )
    change_rows = [(change_id, *change) for change_id, change in enumerate(changes)] * 2
    changes_df = create_null_padded_df(
        table.spark,
        change_rows,
        f"change_id bigint, batch_no int, {input_schema}",
        target_schema,
    )
    initial_data = create_null_padded_df(
        table.spark, initial_data, input_schema, target_schema
    )
    writes = []

    def record_callback_writes():
        with recorded_writes() as written_dfs:
            after_commit()
        writes.append(written_dfs)

    DeliveryMerger(table, initial_data.columns).merge_all(
        Feed.of(changes_df, "feed", target_schema.names[0]),
        initial_data,
        record_callback_writes,
    )
    return writes


def count_base_scans(table, writes):
    base_dir = table.version(1).parts[0].folder.rpartition("/")[2]
    input_files = (df.inputFiles() for written_dfs in writes for df in written_dfs)
    return sum(any(base_dir in path for path in paths) for paths in input_files)


@pytest.fixture
def orders(warehouse):
    return warehouse.table(
        "staging.orders", Layout(["order_id"], deleted_when="is_deleted")
    )


@pytest.fixture
def totals(warehouse):
    return warehouse.table("marts.totals", refresh.TOTALS_LAYOUT)


def merge_orders(orders, after_commit, batches=ORDER_BATCHES):
    return merge_batches(
        orders, INITIAL_ORDERS, batches, ORDER_COLUMNS, ORDERS_SCHEMA, after_commit
    )


def refresh_and_compare_totals(totals, orders):
    refresh.refresh_order_totals(totals, orders)
    expected_df = marts.orders(orders.read()).drop("max_order_seq")
    assert_same_rows(totals.read().select(*expected_df.columns), expected_df)


def test_totals_for_merge_series_are_computed_in_one_pass(orders, totals, at_any_size):
    _, first_writes, *later_writes = merge_orders(
        orders, lambda: refresh_and_compare_totals(totals, orders)
    )
    assert count_base_scans(orders, [first_writes, *later_writes]) == 1
    assert later_writes == [[], [], []]
    assert [version.notes["source_version"] for version in totals.history()] == [
        1,
        2,
        3,
        4,
        5,
    ]
    last_part_df = totals.scan(totals.live().schema, totals.live().parts[-1:])
    affected_df = last_part_df.select("customer_id", "order_count")
    assert_same_rows(affected_df, [(None, 0), ("x", 1), ("y", 1)])


def test_changed_keys_use_bucketed_join_with_orders(orders, totals, as_if_large):
    _, (deltas_df, _), *_ = merge_orders(
        orders, lambda: refresh.refresh_order_totals(totals, orders)
    )
    assert "Bucketed: true" in get_physical_plan(
        deltas_df
    ) and "Broadcast" not in get_physical_plan(deltas_df)


def test_parquet_buffer_limits_are_split_across_drafts_in_one_pass(orders, totals):
    original_options = DataFrameWriter.options
    with mock.patch.object(
        DataFrameWriter, "options", autospec=True, side_effect=original_options
    ) as options_spy:
        merge_orders(orders, lambda: refresh.refresh_order_totals(totals, orders))
    per_draft_limits = {
        name: limit // len(ORDER_BATCHES)
        for name, limit in refresh.PARQUET_BUFFER_OPTIONS.items()
    }
    assert (
        sum(
            per_draft_limits.items() <= call.kwargs.items()
            for call in options_spy.call_args_list
        )
        == 1
    )


def test_multi_pass_refresh_handles_compaction_and_inexact_amounts(
    orders, totals, monkeypatch
):
    monkeypatch.setattr("martworks.tables.table.MERGES_PER_PASS", 2)
    amounts = (math.nan, 1 / 3, 1e18, 2.0)

    def refresh_and_compact():
        refresh_and_compare_totals(totals, orders)
        if orders.note("batch_no") == 1:
            compact(orders)
            compact(totals)

    batches = [[("a", "y", amount, False)] for amount in amounts]
    *_, third_writes, fourth_writes = merge_orders(orders, refresh_and_compact, batches)
    assert third_writes and not fourth_writes


@pytest.mark.parametrize("surprise", ["missed refresh", "other write"])
def test_precomputed_drafts_are_invalidated_by_missed_refresh_or_external_write(
    spark, orders, totals, surprise
):
    def after_commit():
        if orders.note("batch_no") != 2:
            refresh_and_compare_totals(totals, orders)
        elif surprise == "other write":
            refresh.refresh_order_totals(totals, orders)
            orders.merge(
                create_null_padded_df(
                    spark, [("a", "w", 70.0, False)], ORDER_COLUMNS, ORDERS_SCHEMA
                )
            )
            refresh_and_compare_totals(totals, orders)

    merge_orders(orders, after_commit)


def test_interrupted_series_hides_uncommitted_deliveries_and_can_resume(
    spark, orders, totals
):
    def refresh_and_interrupt():
        refresh_and_compare_totals(totals, orders)
        if orders.note("batch_no") == 1:
            raise InterruptedError

    original_settings = spark.conf.getAll
    with pytest.raises(InterruptedError):
        merge_orders(orders, refresh_and_interrupt)
    assert spark.conf.getAll == original_settings
    assert_same_rows(spark.table(totals.name), totals.read(totals.version(2)))
    merge_orders(orders, lambda: refresh_and_compare_totals(totals, orders))
    assert len(totals.history()) == 5


def test_series_of_customer_changes_scans_orders_once(spark, warehouse, at_any_size):
    order_rows = [("a", "x")] * 2 + [
        (None, "x"),
        ("b", None),
        ("c", "late"),
        ("d", ""),
        ("e", "y"),
    ]
    raw_orders = warehouse.table("raw.orders")
    raw_orders.replace(
        create_null_padded_df(
            spark, order_rows, "order_id string, customer_id string", ORDERS_SCHEMA
        )
    )
    customers = warehouse.table("staging.customers", Layout(["customer_id"]))
    mart = warehouse.table("marts.enriched", refresh.ENRICHED_LAYOUT)
    initial_customers = [("x", "first"), ("y", None)]
    batches = (
        [("x", "outdated"), ("x", "second"), ("y", None), ("no orders", "first")],
        [(None, "keyless")],
        [("x", "first"), ("late", "first"), ("", "")],
        [("x", "first"), ("late", None)],
    )

    def refresh_and_compare():
        refresh.refresh_enriched_orders(mart, customers, raw_orders.read(), "unchanged")
        with using(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
            assert_same_rows(
                mart.read(), marts.customer_orders(raw_orders.read(), customers.read())
            )

    _, *writes = merge_batches(
        customers,
        initial_customers,
        batches,
        CUSTOMER_COLUMNS,
        CUSTOMERS_SCHEMA,
        refresh_and_compare,
    )
    rewritten_counts = [
        mart.scan(v.schema, v.parts[-1:]).count() for v in mart.history()
    ]
    assert rewritten_counts == [7, 3, 0, 5, 1]
    assert count_base_scans(raw_orders, writes) == 1


def refresh_and_compare_enriched(mart, orders, customers):
    refresh.refresh_changed_orders(
        mart, orders, customers.read(), str(customers.live().number)
    )
    with using(mart.spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        expected_df = marts.customer_orders(orders.read(), customers.read())
        assert_same_rows(mart.read().drop("is_deleted"), expected_df)


def test_series_with_deletions_scans_customers_once(
    spark, warehouse, orders, at_any_size
):
    customer_rows = [
        ("x", "copy"),
        ("x", "copy"),
        ("y", "one"),
        ("y", None),
        (None, "keyless"),
        ("", ""),
    ]
    customers = warehouse.table("raw.customers")
    customers.replace(
        create_null_padded_df(spark, customer_rows, CUSTOMER_COLUMNS, CUSTOMERS_SCHEMA)
    )
    mart = warehouse.table("marts.enriched", refresh.ENRICHED_BY_ORDER_LAYOUT)
    _, *writes = merge_orders(
        orders, lambda: refresh_and_compare_enriched(mart, orders, customers)
    )
    assert [version.notes["source_version"] for version in mart.history()] == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert count_base_scans(customers, writes) == 1


def test_precomputed_drafts_are_invalidated_when_customers_change(
    spark, warehouse, orders
):
    customers = warehouse.table("raw.customers")
    mart = warehouse.table("marts.enriched", refresh.ENRICHED_BY_ORDER_LAYOUT)

    def rename_and_refresh():
        if (batch_no := orders.note("batch_no", 0)) in (0, 2):
            customers.replace(
                create_null_padded_df(
                    spark, [("x", str(batch_no))], CUSTOMER_COLUMNS, CUSTOMERS_SCHEMA
                )
            )
        refresh_and_compare_enriched(mart, orders, customers)

    merge_orders(orders, rename_and_refresh)
