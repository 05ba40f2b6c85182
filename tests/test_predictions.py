"""Evaluate the ML jobs against simple baselines on held-out data."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from martworks.jobs import predictions
from martworks.session import using
from tests import made_up
from tests.compare import assert_same_rows, run_sql, to_tuples

SCORE_FROM = date(2025, 7, 1)


@pytest.fixture(params=["larger_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    positive_count = is_positive.sum()
    negative_count = (~is_positive).sum()
    u_statistic = (
        scores.rank()[is_positive].sum() - positive_count * (positive_count + 1) / 2
    )
    return u_statistic / (positive_count * negative_count)


def test_segments_are_compact_and_converged(spark, data_dir):
    segments_df = predictions.customer_segments(spark, data_dir)
    features_sql = """
        SELECT customer_id, count(*), max(max(order_date)) OVER () - max(order_date),
               count(*) FILTER (status = 'cancelled') / count(*)
        FROM raw_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1
    """
    assert_same_rows(segments_df.drop("segment"), run_sql(data_dir, features_sql))

    segments_pdf = segments_df.toPandas()
    features = np.c_[
        np.log(segments_pdf.order_count),
        np.log1p(segments_pdf.recency_days),
        segments_pdf.cancelled_share,
    ]
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels, assignments = np.unique(segments_pdf.segment, return_inverse=True)
    centroids = np.array(
        [
            scaled_features[segments_pdf.segment == label].mean(axis=0)
            for label in labels
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert set(labels) <= set(range(5))
    assert (
        squared_distances[np.arange(len(assignments)), assignments].sum()
        <= 0.5 * (scaled_features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.95


def test_segments_do_not_depend_on_partitioning(spark, odd_dir):
    expected_df = predictions.customer_segments(spark, odd_dir)
    with using(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_same_rows(predictions.customer_segments(spark, odd_dir), expected_df)


@pytest.mark.parametrize(("buyers", "segments"), [("ab", [0, 0]), ("abcc", [0, 0, 1])])
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, tmp_path, buyers, segments
):
    orders = [
        (None, customer_id, SCORE_FROM, None, None, None, None)
        for customer_id in buyers
    ]
    data_dir = made_up.write_sources(tmp_path, {"raw_orders": orders})
    actual_rows = (
        predictions.customer_segments(spark, data_dir).orderBy("customer_id").collect()
    )
    assert [row.segment for row in actual_rows] == segments


def test_risk_auc_is_at_least_customer_cancellation_rate_baseline(
    spark, larger_sample_dir
):
    terminal_statuses = ("cancelled", "completed")
    sql = f"FROM raw_orders WHERE order_date < '{SCORE_FROM}' AND status IN {terminal_statuses}"
    train_pdf = run_sql(larger_sample_dir, sql).to_pandas()
    train_labels = train_pdf.status == "cancelled"
    holdout_pdf = predictions.order_cancellation_risk(
        spark, larger_sample_dir
    ).toPandas()
    holdout_pdf = holdout_pdf[holdout_pdf.status.isin(terminal_statuses)]
    cancellation_rates = holdout_pdf.customer_id.map(
        train_labels.groupby(train_pdf.customer_id).mean()
    )
    holdout_labels = holdout_pdf.status == "cancelled"
    baseline_auc = area_under_curve(
        cancellation_rates.fillna(train_labels.mean()), holdout_labels
    )
    assert area_under_curve(holdout_pdf.risk, holdout_labels) >= baseline_auc


def test_every_holdout_order_is_scored_without_label_leakage(
    spark, odd_dir, tmp_path, as_if_large
):
    scored_df = predictions.order_cancellation_risk(spark, odd_dir)
    holdout_orders = run_sql(
        odd_dir, f"FROM raw_orders WHERE order_date >= '{SCORE_FROM}'"
    )
    assert_same_rows(
        scored_df.drop("risk"), holdout_orders.select(scored_df.columns[:-1])
    )
    assert all(0 <= row.risk <= 1 for row in scored_df.collect())

    masked_orders = [
        (
            (*row[:3], "cancelled", *row[4:6], None)
            if row[2] and row[2] >= SCORE_FROM
            else row
        )
        for row in made_up.generate_edge_case_sources()["raw_orders"]
    ]
    masked_dir = made_up.write_sources(tmp_path, {"raw_orders": masked_orders})
    rescored_df = predictions.order_cancellation_risk(spark, masked_dir)
    assert_same_rows(rescored_df.drop("status"), scored_df.drop("status"))


def test_forecast_error_is_within_tolerance_of_four_week_seasonal_baseline(
    spark, data_dir
):
    sql = "SELECT region, sale_date FROM raw_sales WHERE sale_date IS NOT NULL"
    counts = Counter(to_tuples(run_sql(data_dir, sql)))
    forecast_start = max(day for _, day in counts) - timedelta(27)
    regions = {region for region, day in counts if day < forecast_start}
    forecast_keys = [
        (region, forecast_start + timedelta(offset))
        for region in regions
        for offset in range(28)
    ]

    def predict_baseline(region: str, day: date) -> float:
        same_weekday = forecast_start + timedelta((day - forecast_start).days % 7)
        return (
            sum(
                counts[region, same_weekday - timedelta(weeks=lag)]
                for lag in range(1, 5)
            )
            / 4
        )

    forecast_rows = predictions.forecast_sales_volume(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in forecast_rows],
        [(*key, counts[key]) for key in forecast_keys],
    )
    assert all(row.expected_rows >= 0 for row in forecast_rows)
    total_abs_error = sum(
        abs(row.expected_rows - row.actual_rows) for row in forecast_rows
    )
    assert (
        total_abs_error
        <= 1.15
        * sum(abs(predict_baseline(*key) - counts[key]) for key in forecast_keys)
        + 5
    )


def test_forecast_has_no_leakage_from_holdout_period(spark, odd_dir, tmp_path):
    sales = made_up.generate_edge_case_sources()["raw_sales"]
    latest_sale = max(sales, key=lambda sale: sale[3] or date.min)
    spike_dir = made_up.write_sources(
        tmp_path, {"raw_sales": sales + [latest_sale] * 500}
    )
    forecasts = (
        predictions.forecast_sales_volume(spark, source_dir)
        for source_dir in (odd_dir, spike_dir)
    )
    assert_same_rows(*(forecast_df.drop("actual_rows") for forecast_df in forecasts))


@pytest.mark.parametrize(
    "job",
    [
        predictions.customer_segments,
        predictions.order_cancellation_risk,
        predictions.forecast_sales_volume,
    ],
)
def test_empty_sources_produce_no_predictions(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_forecast_uses_multi_year_sales_history(spark, odd_dir, tmp_path):
    sales = made_up.generate_edge_case_sources()["raw_sales"]
    mondays = (date(2022, 1, 3) + timedelta(weeks=week) for week in range(30))
    historical_sales = [
        (None, None, None, day, None, None, None, "APAC", None) for day in mondays
    ]
    extended_dir = made_up.write_sources(
        tmp_path, {"raw_sales": sales + historical_sales}
    )
    original_df, extended_df = (
        predictions.forecast_sales_volume(spark, source_dir)
        for source_dir in (odd_dir, extended_dir)
    )
    assert {
        row.region for row in set(original_df.collect()) - set(extended_df.collect())
    } == {"APAC"}
