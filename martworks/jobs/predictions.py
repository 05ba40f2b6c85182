"""Machine learning and forecasting jobs over the source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martworks.learning.cancellation import CancellationModel
from martworks.learning.forecast import forecast_daily_rows
from martworks.learning.segments import build_customer_features, with_segments
from martworks.sources.raw import read_source


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into up to five segments by order frequency, recency and cancellations."""
    return with_segments(
        build_customer_features(read_source(spark, data_dir, "raw_orders"))
    )


def order_cancellation_risk(
    spark: SparkSession, data_dir: str, score_from: date = date(2025, 7, 1)
) -> DataFrame:
    """Train on orders before ``score_from`` and score cancellation risk from that date onward."""
    orders = read_source(spark, data_dir, "raw_orders")
    model = CancellationModel.fit(orders.filter(col("order_date") < score_from))
    scored_df = model.score(orders.filter(col("order_date") >= score_from))
    return scored_df.select("order_id", "customer_id", "order_date", "status", "risk")


def forecast_sales_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily sales counts per region for the last 28 days."""
    return forecast_daily_rows(
        read_source(spark, data_dir, "raw_sales"), "region", "sale_date"
    )
