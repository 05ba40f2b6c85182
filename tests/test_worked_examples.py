"""Boundary tests for each rule, using synthetic rows and hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from martworks.jobs import (
    builds,
    customers,
    merges,
    orders,
    reports,
    runs,
    source_checks,
)
from martworks.operators.combine import create_literal_df
from martworks.operators.running import with_preceding_values
from martworks.sources.raw import SCHEMAS
from tests import made_up
from tests.compare import assert_same_rows
from tests.plans import largest_task_share, get_physical_plan

NOON = datetime(2026, 1, 10, 12)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


@pytest.fixture
def sources(tmp_path):
    """Return a function that writes source tables from rows with only the relevant columns."""

    def write_tables(**tables: list[dict]) -> str:
        def build_row(name: str, index: int, row: dict) -> tuple:
            metadata = {"change_id": index, "batch_no": 1, "received_at": NOON}
            return tuple(map((metadata | row).get, SCHEMAS[name].names))

        rows = {
            name: [build_row(name, *row) for row in enumerate(tables[name])]
            for name in tables
        }
        return made_up.write_sources(tmp_path, rows)

    return write_tables


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def test_duplicate_customer_fans_out_orders_and_fails_uniqueness_check(spark, sources):
    source_dir = sources(
        raw_orders=table("order_id customer_id", ("a", "twice"), ("b", "unknown")),
        raw_customers=table("customer_id", ("twice",), ("twice",), (None,)),
    )
    (summary,) = runs.run_one_model(spark, source_dir).collect()
    assert summary[2:] == (3, 3, 2, False, "unique_customer_orders_order_id: 1")


def test_freshness_status_changes_one_full_second_past_each_threshold(spark, sources):
    second = timedelta(seconds=1)
    source_dir = sources(
        raw_orders=table(
            "updated_at", (NOON - 12 * HOUR - second + TICK,), (NOON + TICK,)
        ),
        raw_customers=table("updated_at", (NOON - 12 * HOUR - second,), (None,)),
        raw_sales=table("updated_at", (NOON - 48 * HOUR,)),
        raw_order_updates=table("updated_at", (NOON - 48 * HOUR - second,)),
    )
    assert_same_rows(
        source_checks.source_freshness(spark, source_dir, NOON).drop(
            "latest_updated_at"
        ),
        [
            ("raw_orders", 2, 0, 1, 43_200, "pass"),
            ("raw_customers", 2, 1, 0, 43_201, "warn"),
            ("raw_sales", 1, 0, 0, 172_800, "warn"),
            ("raw_order_updates", 1, 0, 0, 172_801, "error"),
            ("raw_customer_updates", 0, 0, 0, None, "error"),
        ],
    )


def test_daily_volume_is_anomalous_only_below_half_or_above_twice_baseline(
    spark, sources
):
    counts = [4] * 28 + [2, 1, 0, 8, 9]
    dates = (
        date(2025, 1, 1) + timedelta(n)
        for n, count in enumerate(counts)
        for _ in range(count)
    )
    source_dir = sources(raw_sales=table("sale_date", *zip(dates)))
    results = sorted(source_checks.daily_volume_check(spark, source_dir).collect())
    assert [row.verdict for row in results] == ["unknown"] * 28 + [
        "ok",
        "low",
        "low",
        "ok",
        "high",
    ]


def test_change_is_late_only_after_24_hours_and_duplicates_count_once(spark, sources):
    changes = table(
        "change_id order_id updated_at",
        (1, "a", NOON - 24 * HOUR),
        (2, "a", NOON - 24 * HOUR - TICK),
        (2, "a", NOON - 24 * HOUR - TICK),
        (3, "a", NOON - 24 * HOUR),
        (4, None, NOON + TICK),
        (5, None, NOON),
    )
    result_df = source_checks.delivery_lateness(
        spark, sources(raw_order_updates=changes)
    )
    assert_same_rows(result_df, [(1, 6, 5, 1, 1, 86_400_000_001, 1)])


def test_status_transitions_are_ordered_by_update_time_then_arrival(spark, sources):
    changes = table(
        "order_id status updated_at",
        ("a", "completed", NOON + 3 * HOUR),
        ("a", "pending", NOON),
        ("a", "pending", NOON + HOUR),
        ("a", None, NOON + 3 * HOUR),
        ("a", "cancelled", None),
    )
    result_df = orders.order_status_transitions(
        spark, sources(raw_order_updates=changes)
    )
    assert_same_rows(
        result_df, [("pending", "completed", 1, 1, 2.0), ("completed", None, 1, 1, 0.0)]
    )


def test_hot_key_share_and_median_multiple_thresholds_are_inclusive(spark, sources):
    customer_ids = ["a", "b", "c", "c", "d", "d", "e", "e", "e", "e", *[None] * 10]
    source_dir = sources(raw_orders=table("customer_id", *zip(customer_ids)))
    for thresholds, hot_keys in (
        ((0.5, 99), {None}),
        ((0.51, 5.1), set()),
        ((1, 2), {None, "e"}),
    ):
        result_df = source_checks.key_skew_profile(
            spark, source_dir, *thresholds
        ).filter("is_hot")
        assert {row.customer_id for row in result_df.collect()} == hot_keys


def test_top_products_are_ranked_by_net_units_then_id(spark, sources):
    sales = table(
        "product_id quantity", ("b", 5), ("a", 9), ("a", -4), ("c", 5), (None, 9)
    )
    result_df = reports.top_products_by_region(spark, sources(raw_sales=sales), top=2)
    assert [row[2:5] for row in sorted(result_df.collect())] == [
        (1, "a", 5),
        (2, "b", 5),
    ]


def test_incremental_model_keeps_last_received_change_even_if_stale(spark, sources):
    source_dir = sources(
        raw_orders=table("order_id updated_at", ("a", NOON), ("b", NOON)),
        raw_order_updates=table(
            "order_id updated_at", ("a", NOON + HOUR), ("a", NOON - HOUR)
        ),
    )
    result_df = runs.run_incremental_orders(spark, source_dir).select(
        "order_id", "updated_at", "change_id"
    )
    assert_same_rows(result_df, [("a", NOON - HOUR, 1), ("b", NOON, None)])


def test_cohorts_exclude_sentinel_dates_and_inactive_months(spark, sources):
    december = date(2024, 12, 1)
    february = date(2025, 2, 1)
    order_rows = table(
        "customer_id order_date",
        ("", date(2024, 12, 31)),
        ("a", date(1970, 1, 1)),
        ("a", december),
        ("a", february),
        ("a", date(2025, 2, 28)),
        (None, february),
    )
    result_df = builds.build_customer_cohorts(spark, sources(raw_orders=order_rows))
    expected = [(december, december, 0, 2, 2, 1.0), (december, february, 2, 2, 1, 0.5)]
    assert_same_rows(result_df, expected)


def test_deletes_fully_propagate_to_both_marts(spark, sources, warehouse):
    source_dir = sources(
        raw_customers=table("customer_id", ("gone",), ("gone",), ("x",)),
        raw_orders=table(
            "order_id customer_id amount", ("a", "gone", 1.0), ("b", "x", 0.1)
        ),
        raw_order_changelog=table(
            "batch_no order_id customer_id amount is_deleted",
            (1, "a", "x", 7.0, True),
            (1, "b", None, None, True),
            (1, "huge", "x", 1e18, False),
            (1, None, None, None, True),
            (2, "b", "x", 0.2, None),
            (2, "brief", "x", 3.0, False),
            (2, "brief", None, None, True),
            (3, "huge", None, None, True),
        ),
    )
    result_df = merges.merge_with_deletes(spark, source_dir, warehouse)
    assert sorted(
        result_df.select("mart", "order_id", "customer_id", "total_amount").collect()
    ) == [
        ("customer_orders", "b", "x", None),
        ("orders", None, "x", 0.2),
    ]
    assert warehouse.read("staging.remaining_orders_keyless").count() == 1


def test_customer_history_for_hot_key_is_not_recomputed_per_window(
    spark, sources, as_if_large
):
    updates = [("hot", str(n // 2), NOON + n * HOUR) for n in range(400)]
    source_dir = sources(
        raw_customer_updates=table("customer_id region updated_at", *updates)
    )
    history_df = customers.customer_history(spark, source_dir)
    assert "raw_customer_updates" not in get_physical_plan(history_df)
    assert history_df.count() == 200


def test_preceding_values_for_hot_key_are_computed_across_tasks(spark, as_if_large):
    skewed_df = create_literal_df(
        spark, [("hot", n) for n in range(2000)], "key string, n int"
    )
    result_df = with_preceding_values(skewed_df, ["key"], ["n"], "n", 2)
    assert_same_rows(result_df, [("hot", n, list(range(n))[-2:]) for n in range(2000)])
    assert largest_task_share(result_df) < 0.5
