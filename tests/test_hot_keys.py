"""Joins and windows return exact results and balance work across tasks under key skew."""

import itertools
import random
import statistics

import pytest
from pyspark.sql.functions import col

from martworks.operators import running
from martworks.operators.combine import join_on_key, create_literal_df
from martworks.operators.quantiles import exact_quantiles
from martworks.operators.skew import find_hot_keys, skew_join
from tests.compare import assert_same_rows
from tests.plans import largest_task_share, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "key string, place int, value int"


def generate_skewed_rows(hot_key, count=1500):
    """Generate rows with distinct ``place`` values, about 90% of them keyed by ``hot_key``."""
    rng = random.Random(1)
    keys = rng.choices((hot_key, "a", "b", None), (27, 1, 1, 1), k=count)
    positions = rng.sample([None, *range(count - 1)], count)
    values = (rng.randrange(-50, 50) if rng.random() < 0.1 else None for _ in keys)
    return list(zip(keys, positions, values))


def group_by_key(rows):
    sorted_rows = sorted(
        rows, key=lambda row: (repr(row[0]), row[1] is not None, row[1])
    )
    return {
        key: list(group)
        for key, group in itertools.groupby(sorted_rows, lambda row: row[0])
    }


@pytest.mark.parametrize("hot", ["hot", None])
def test_running_aggregates_match_python_reference(spark, hot):
    rows, expected = generate_skewed_rows(hot), []
    for group in group_by_key(rows).values():
        positions = [None, *(position for _, position, _ in group), None]
        for row_number, row in enumerate(group, start=1):
            frame_values = [
                value for _, _, value in group[:row_number] if value is not None
            ]
            aggregates = (
                (sum(frame_values), max(frame_values), frame_values[-1])
                if frame_values
                else (None, None, None)
            )
            lag_and_lead = (positions[row_number - 1], positions[row_number + 1])
            expected.append((*row, row_number, len(group), *aggregates, *lag_and_lead))

    value = col("value")
    actual_df = running.with_running_aggregates(
        create_literal_df(spark, rows, SCHEMA),
        ["key"],
        ["place"],
        number=running.row_number(),
        count=running.row_count(),
        total=running.running_sum(value),
        greatest=running.running_max(value),
        last=running.last_non_null(value),
        before=running.previous_row("place"),
        after=running.next_row("place"),
    ).withColumns({"before": col("before.place"), "after": col("after.place")})
    assert_same_rows(actual_df, expected)
    assert largest_task_share(actual_df) < 0.5


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark):
    duplicates_df = create_literal_df(spark, [("hot", 1, 2)] * 1500, SCHEMA)
    actual_df = running.with_running_aggregates(
        duplicates_df, ["key"], ["place"], number=running.row_number()
    )
    assert_same_rows(
        actual_df, [("hot", 1, 2, row_number) for row_number in range(1, 1501)]
    )
    assert largest_task_share(actual_df) < 0.5


def test_running_aggregates_use_plain_window_without_hot_keys(spark):
    df = spark.range(1500).selectExpr("id div 3 AS key", "id")
    plan = get_physical_plan(
        running.with_running_aggregates(
            df, ["key"], ["id"], number=running.row_number()
        )
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_quantiles_are_exact(spark):
    rows, expected = generate_skewed_rows("hot"), []
    for key, group in group_by_key(rows).items():
        values = [position for _, position, _ in group if position is not None]
        p90 = values[-(-9 * len(values) // 10) - 1]
        expected.append((key, len(values), float(statistics.median(values)), p90))
    actual_df = exact_quantiles(
        create_literal_df(spark, rows, SCHEMA), ["key"], "place", {"p90": 90}
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    ("hot", "null_safe"), [("hot", False), (None, False), (None, True)]
)
def test_salted_join_matches_unsalted_join(spark, how, hot, null_safe):
    left_df = create_literal_df(spark, generate_skewed_rows(hot), SCHEMA)
    right_df = create_literal_df(
        spark, [("hot", 1), ("hot", 1), ("a", 2), (None, 3)], "key string, x int"
    )
    salted_df = skew_join(left_df, right_df, ["key"], how, null_safe)
    assert_same_rows(salted_df, join_on_key(left_df, right_df, ["key"], how, null_safe))
    if how == "left":
        assert largest_task_share(salted_df) < 0.5


def test_skew_join_splits_right_side_hot_key(spark):
    left_df = create_literal_df(
        spark, [("hot", 1), ("hot", 2), ("z", 3), (None, 4)], "key string, x int"
    )
    right_df = create_literal_df(spark, generate_skewed_rows("hot"), SCHEMA)
    salted_df = skew_join(left_df, right_df, ["key"], right_repeats=True)
    assert_same_rows(salted_df, left_df.join(right_df, "key", "left"))
    assert largest_task_share(salted_df) < 0.5


def test_only_hot_keys_are_collected(spark):
    df = spark.range(100_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert [row.key for row in find_hot_keys(df, ["key"]).collect()] == [-1]


def test_skew_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="salting"):
        skew_join(spark.range(1), spark.range(1), ["id"], "full")
