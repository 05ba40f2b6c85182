import random

import pytest

from martworks.operators.combine import create_literal_df
from martworks.operators.components import connected_components
from martworks.operators.diff import diff_rows
from martworks.operators.history import as_of_join, build_validity_periods
from martworks.operators.latest import latest_per_key
from martworks.session import using
from tests.compare import assert_same_rows
from tests.plans import get_physical_plan
from tests.settings import LARGE_TABLE_SETTINGS


@pytest.fixture
def versions(spark):
    rows = [("a", 10, 1, "x"), ("a", 20, 2, "x"), ("a", 30, 3, "y"), ("a", 30, 4, None)]
    rows += [("a", 40, 5, None), ("a", 50, 6, "x"), ("b", 10, None, None)]
    return create_literal_df(
        spark, rows, "key string, time int, arrival int, value string"
    )


def test_validity_periods_ignore_unchanged_and_superseded_versions(versions):
    assert_same_rows(
        build_validity_periods(versions, ["key"], "time", ["value"], ["arrival"]),
        [
            ("a", 10, 30, "x", False),
            ("a", 30, 50, None, False),
            ("a", 50, None, "x", True),
            ("b", 10, None, None, True),
        ],
    )


def test_as_of_join_matches_version_valid_at_event_time(spark, versions):
    expected = [("a", 9, None), ("a", 10, 1), ("a", 29, 2), ("a", 30, 4), ("a", 30, 4)]
    expected += [("a", None, None), (None, 99, None), ("c", 99, None)]
    events_df = create_literal_df(
        spark, [row[:2] for row in expected], "key string, time int"
    )
    actual_df = as_of_join(
        events_df, versions, ["key"], "time", ["arrival"], alias="seen"
    )
    assert_same_rows(actual_df.select("key", "time", "seen.arrival"), expected)


def test_latest_per_key_returns_whole_rows_using_partial_aggregation(versions):
    latest_df = latest_per_key(versions.filter("time < 50"), ["key"], ["arrival"])
    assert "Partial" in get_physical_plan(latest_df).partition("Exchange")[2]
    assert_same_rows(latest_df, [("a", 40, 5, None), ("b", 10, None, None)])


def test_diff_reports_change_type_and_changed_columns(spark):
    schema = "key int, a string, b string"
    before_df = create_literal_df(
        spark, [(1, "x", None), (2, "x", None), (3, None, None)], schema
    )
    after_df = create_literal_df(
        spark, [(1, "x", None), (2, None, ""), (4, None, None)], schema
    )
    assert_same_rows(
        diff_rows(before_df, after_df, ["key"]).drop("old", "new"),
        [(2, "updated", "a,b"), (3, "deleted", None), (4, "inserted", None)],
    )


@pytest.mark.parametrize("settings", [{}, LARGE_TABLE_SETTINGS], ids=["small", "large"])
def test_connected_components_handles_long_chains_and_large_star_graphs(
    spark, settings
):
    nodes = random.Random(3).sample(range(1000), 402)
    chain = nodes[:60]
    star = nodes[60:400]
    pair = nodes[400:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        pair,
        pair[::-1],
    ]
    edges += [(5000, 5000), (5001, None)]
    with using(spark, settings):
        labels = connected_components(
            create_literal_df(spark, edges, "a int, b int")
        ).collect()
    nodes_by_component = {}
    for node, component in labels:
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, (chain, star, pair))
    )
