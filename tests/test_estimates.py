"""Tests that approximate aggregations stay within their error bounds relative to exact results."""

import bisect
from collections import Counter, defaultdict

import pytest

from martworks.jobs import estimates
from martworks.operators.sketches import frequent_values
from tests.compare import run_sql, to_tuples
from tests.plans import get_physical_plan


@pytest.fixture(params=["larger_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_hot_keys(spark, data_dir):
    reported = estimates.approx_hot_keys(spark, data_dir).collect()
    for table, keys in estimates.JOIN_KEYS.items():
        for key in keys:
            counts = Counter(
                run_sql(data_dir, f"FROM {table}")[key].drop_null().to_pylist()
            )
            total = counts.total()
            hot_keys = {
                row.key_value: row
                for row in reported
                if row.key_column == f"{table}.{key}"
            }
            assert {
                value for value, count in counts.items() if count >= 0.01 * total
            } <= set(hot_keys)
            for value, row in hot_keys.items():
                assert counts[value] >= 0.005 * total and row.non_null_rows == total
                assert abs(row.estimated_rows - counts[value]) <= 0.005 * total


def test_frequent_value_is_not_evicted_by_rare_values(spark):
    df = spark.range(200_000, numPartitions=2).selectExpr(
        "string(greatest(id, 1999)) AS key"
    )
    (actual,) = frequent_values(df, ["key"], 0.01).collect()
    assert actual.value == "1999" and abs(actual.estimated_rows - 2000) <= 250


def test_distinct_keys(spark, data_dir):
    counts_sql = "count(*), count(DISTINCT order_id), count(DISTINCT customer_id) FROM raw_orders"
    sql = f"""
        SELECT coalesce(strftime(order_date, '%Y-%m'), 'unknown'), {counts_sql} GROUP BY 1
        UNION ALL SELECT 'all', {counts_sql}
    """
    exact = sorted(to_tuples(run_sql(data_dir, sql)))
    estimated = sorted(to_tuples(estimates.approx_distinct_keys(spark, data_dir)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        for estimate, count in zip(estimated_row[2:], exact_row[2:]):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_amount_quantiles(spark, data_dir):
    amounts = defaultdict(list)
    sql = "SELECT currency, amount FROM raw_orders WHERE amount IS NOT NULL ORDER BY amount"
    for currency, amount in to_tuples(run_sql(data_dir, sql)):
        amounts[currency].append(amount)
    quantiles = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 6 * len(amounts)
    for currency, pct, count, amount in quantiles:
        values = amounts[currency]
        min_rank = bisect.bisect_left(values, amount) + 1
        max_rank = bisect.bisect_right(values, amount)
        tolerance = 0.001 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= pct * count / 100 <= max_rank + tolerance


def test_quantile_summaries_merge_in_two_stages_without_coalescing_scan(
    spark, sample_dir
):
    plan = get_physical_plan(estimates.approx_amount_quantiles(spark, sample_dir))
    assert "Coalesce" not in plan and plan.count("Exchange hashpartitioning") == 2
