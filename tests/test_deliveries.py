"""Tests for merging numbered delivery batches and incrementally refreshing marts."""

import math
import re
from datetime import datetime, timedelta

import pytest

from martworks.models import marts
from martworks.operators.checks import not_null
from martworks.operators.combine import create_literal_df
from martworks.plans import merging, raw_layer, refresh
from martworks.plans.high_water_mark import load_above_mark
from martworks.plans.merging import DeliveryMerger, RejectedDelivery
from martworks.plans.publishing import publish_passing_deliveries
from martworks.sources.deliveries import Feed
from martworks.sources.raw import CUSTOMERS_SCHEMA, ORDERS_SCHEMA
from martworks.tables.compaction import MAX_PARTS
from martworks.tables.versions import Layout
from tests.compare import assert_same_rows
from tests.plans import (
    largest_task_share,
    get_physical_plan,
    recorded_writes,
    shuffled_rows,
)

COLUMNS = ("order_id", "customer_id", "amount")


@pytest.fixture
def feed_of(spark):
    def create_feed(
        *batches, columns="order_id string, customer_id string, amount double"
    ):
        changes = (
            (batch_no, *row)
            for batch_no, batch in enumerate(batches, start=1)
            for row in batch
        )
        rows = [(change_id, *change) for change_id, change in enumerate(changes)]
        df = create_literal_df(
            spark, rows, f"change_id bigint, batch_no int, {columns}"
        )
        return Feed.of(df, "orders", "order_id")

    return create_feed


@pytest.fixture
def open_merger(warehouse):
    """Return a factory that creates a new merger on each call to simulate a new run."""

    def create_merger(columns=COLUMNS):
        table = warehouse.table("staging.orders", Layout(key=("order_id",)))
        return DeliveryMerger(table, columns, warehouse.table("staging.keyless"))

    return create_merger


def test_merge_and_null_key_quarantine_are_idempotent(feed_of, open_merger):
    batches = ([("a", "x", 1.0), ("a", "x", 2.0), (None, "x", 3.0)], [(None, "y", 4.0)])
    open_merger().merge_all(feed_of(*batches))
    merger = open_merger()
    merges = merger.merge_all(feed_of(*batches, [("b", None, None)]))
    assert [merge.delivery.batch_no for merge in merges] == [3]
    assert_same_rows(merger.table.read(), [("a", "x", 2.0), ("b", None, None)])
    assert_same_rows(
        merger.keyless.read().select("batch_no", "amount"), [(1, 3.0), (2, 4.0)]
    )


def test_compaction_preserves_time_travel_to_each_batch(feed_of, open_merger):
    amounts = [float(number) for number in range(1, MAX_PARTS + 4)]
    merger = open_merger()
    merger.merge_all(feed_of(*([("a", "x", n), (str(n), "x", 0.0)] for n in amounts)))
    table = merger.table
    assert len(table.live().parts) <= MAX_PARTS
    for batch_no in (2, MAX_PARTS + 1, len(amounts)):
        snapshot_df = table.read(merging.version_after_batch(table, batch_no))
        assert snapshot_df.selectExpr("count(*)", "sum(amount)").first() == (
            batch_no + 1,
            batch_no,
        )


def test_merge_metrics_account_for_existing_rows(feed_of, open_merger):
    first_batch = [("a", "x", None), ("b", "x", 1.0)]
    open_merger().merge_all(feed_of(first_batch))
    merger = open_merger()
    later_batches = (
        [("a", "x", None), ("b", "x", None), ("c", "x", 1.0)],
        [(None, "x", 1.0)],
        first_batch,
    )
    merges = merger.merge_all(feed_of(first_batch, *later_batches))
    assert merging.compute_merge_metrics(merger.table, merges) == [
        (1, 1, 1),
        (0, 0, 0),
        (0, 1, 1),
    ]


def test_rejected_deliveries_report_null_and_duplicate_key_counts(feed_of):
    invalid_batch = [("a", "x", 1.0)] * 3 + [(None, "x", 1.0)] * 2
    valid_feed, rejections = merging.validate_delivery_keys(
        feed_of(invalid_batch, [("a", None, None)])
    )
    assert valid_feed.batch_numbers == [2]
    assert rejections == [RejectedDelivery(batch_no=1, null_keys=2, repeated_keys=1)]


def test_append_rejects_schema_mismatch(feed_of, warehouse):
    table = warehouse.table("raw.orders")
    raw_layer.append_deliveries(table, feed_of([("a", "x", 1.0)]))
    with pytest.raises(ValueError, match="is declared as"):
        raw_layer.append_deliveries(
            table, feed_of([], [("b",)], columns="order_id string")
        )
    assert len(table.history()) == 1


def test_older_delivery_is_not_republished(feed_of, warehouse):
    table = warehouse.table("staging.latest")
    feed = feed_of([("a", "x", 1.0)], [("b", "x", 2.0)], [(None, "x", 3.0)])
    for _ in range(2):
        publish_passing_deliveries(table, feed, [not_null("order_id")])
    assert [version.notes["batch_no"] for version in table.history()] == [1, 2]


def test_high_water_mark_persists_across_runs_and_lookback_is_exclusive(
    feed_of, open_merger
):
    columns = "order_id string, updated_at timestamp_ntz"
    noon = datetime(2026, 1, 2, 12)
    cutoff = noon - timedelta(hours=1)
    batches = (
        [("a", noon)],
        [("b", cutoff), ("c", cutoff + timedelta(microseconds=1))],
    )
    for batch_count in (1, 2):
        feed = feed_of(*batches[:batch_count], columns=columns)
        (load,) = load_above_mark(open_merger(["order_id"]), feed, timedelta(hours=1))
    assert (load.mark, load.taken, load.missed) == (noon, 1, 1)
    assert load.version.notes["mark"] == noon.isoformat()


def test_incremental_totals_match_full_rebuild_after_each_delivery(
    feed_of, open_merger, warehouse
):
    feed = feed_of(
        [("a", "x", 0.1), ("b", "x", 1e18), ("c", "y", math.nan), ("d", None, 1 / 3)],
        [("b", "z", None), ("c", "y", 5.0), ("e", None, 2.0)],
        [("a", "z", 0.1), ("d", "y", math.inf)],
    )
    merger = open_merger()
    mart = warehouse.table("marts.totals", refresh.TOTALS_LAYOUT)

    def refresh_and_compare():
        refresh.refresh_order_totals(mart, merger.table)
        rebuilt_df = marts.orders(merger.table.read()).drop("max_order_seq")
        assert_same_rows(mart.read().select(*rebuilt_df.columns), rebuilt_df)

    merger.merge_all(feed, after_commit=refresh_and_compare)


def test_refresh_catches_up_on_missed_batches_and_writes_only_affected_customers(
    feed_of, open_merger, warehouse
):
    batches = (
        [("a", "x", 1.0), ("b", "quiet", 2.0)],
        [("a", "y", 3.0)],
        [("a", "z", 4.0)],
    )
    merger = open_merger()
    mart = warehouse.table("marts.totals", refresh.TOTALS_LAYOUT)
    for batch_count in (1, 3):
        merger.merge_all(feed_of(*batches[:batch_count]))
        refresh.refresh_order_totals(mart, merger.table)
    current_version = mart.live()
    written_df = mart.scan(current_version.schema, current_version.parts[-1:])
    assert_same_rows(
        written_df.select("customer_id", "order_count"), [("x", 0), ("z", 1)]
    )
    totals_df = mart.read().select("customer_id", "total_amount")
    assert_same_rows(totals_df, [("quiet", 2.0), ("z", 4.0)])


def test_enriched_orders_are_rebuilt_only_when_incremental_refresh_is_insufficient(
    spark, warehouse
):
    customers = warehouse.table("staging.customers", Layout(key=("customer_id",)))
    mart = warehouse.table("marts.enriched", refresh.ENRICHED_LAYOUT)

    def create_customers(**names):
        return create_literal_df(
            spark, [(*pair, *[None] * 4) for pair in names.items()], CUSTOMERS_SCHEMA
        )

    def run_refresh(customer_ids: str) -> tuple[str, dict]:
        orders_df = create_literal_df(
            spark, [(None, key, *[None] * 5) for key in customer_ids], ORDERS_SCHEMA
        )
        refresh.refresh_enriched_orders(
            mart, customers, orders_df, orders_id=customer_ids
        )
        names_df = mart.read().select("customer_id", "customer_name")
        return mart.live().operation, dict(names_df.collect())

    customers.merge(create_customers(x="first"))
    assert run_refresh("xy") == ("replace", {"x": "first", "y": None})
    customers.merge(create_customers(y="late"))
    assert run_refresh("xy") == ("merge", {"x": "first", "y": "late"})
    customers.replace(create_customers(y="only"))
    assert run_refresh("xy") == ("replace", {"x": None, "y": "only"})
    assert run_refresh("yz") == ("replace", {"y": "only", "z": None})


def test_stale_changes_are_dropped_on_write_to_allow_predicate_pushdown(
    spark, feed_of, warehouse
):
    columns = "order_id string, updated_at int, status string"
    initial_data = [(f"o{n}", 5, "start", None) for n in range(3000)] + [
        ("undated", None, "start", None)
    ]
    feed = feed_of(
        [
            ("o0", 4, "stale"),
            ("o1", 5, "tie"),
            ("o2", 9, "newer"),
            ("undated", None, "tie"),
        ],
        [
            ("o1", 5, "later tie"),
            ("o2", 8, "stale"),
            ("o3", None, "stale"),
            ("new", None, "new"),
        ],
        columns=columns,
    )
    table = warehouse.table("staging.newest", Layout(key=("order_id",)))
    initial_data = create_literal_df(
        spark, initial_data, f"{columns}, change_id bigint"
    )
    DeliveryMerger(
        table, initial_data.columns, precedence=merging.LATEST_UPDATE_ORDER
    ).merge_all(feed, initial_data)

    changed_df = table.read().filter("status != 'start'").select("order_id", "status")
    expected = [
        ("o1", "later tie"),
        ("o2", "newer"),
        ("undated", "tie"),
        ("new", "new"),
    ]
    assert re.search(
        r"Bucketed: .*PushedFilters: \[[^]]*status", get_physical_plan(changed_df)
    )
    assert_same_rows(changed_df, expected)
    assert (
        table.scan(initial_data.schema, table.live().parts)
        .filter("status = 'stale'")
        .isEmpty()
    )


def test_totals_refresh_shuffles_only_affected_rows(
    spark, feed_of, open_merger, warehouse, as_if_large
):
    merger = open_merger()
    mart = warehouse.table("marts.totals", refresh.TOTALS_LAYOUT)
    initial_df = (
        spark.range(5000).selectExpr("string(id)", "string(id)", "1 / 3").toDF(*COLUMNS)
    )
    batches = ([("1", "2", 4.0)], [("3", "1", 5.0)])
    for batch_count in (0, 1, 2):
        merger.merge_all(feed_of(*batches[:batch_count]), initial_df)
        with recorded_writes() as written_dfs:
            refresh.refresh_order_totals(mart, merger.table)
    assert 0 < sum(map(shuffled_rows, written_dfs)) < 50


def test_enrichment_refresh_shuffles_only_affected_orders_and_reads_avoid_hot_key_skew(
    spark, warehouse, as_if_large
):
    customers = warehouse.table("staging.customers", Layout(key=("customer_id",)))
    mart = warehouse.table("marts.enriched", refresh.ENRICHED_LAYOUT)
    order_rows = [(str(n), "hot" if n else "cold", *[None] * 5) for n in range(5000)]
    orders_df = create_literal_df(spark, order_rows, ORDERS_SCHEMA)
    for name in ("first", "second"):
        customers.merge(
            create_literal_df(spark, [("cold", name, *[None] * 4)], CUSTOMERS_SCHEMA)
        )
        with recorded_writes() as written_dfs:
            refresh.refresh_enriched_orders(
                mart, customers, orders_df, orders_id="unchanged"
            )
    assert 0 < sum(map(shuffled_rows, written_dfs)) < 50
    assert largest_task_share(spark.table(mart.name)) < 0.5
