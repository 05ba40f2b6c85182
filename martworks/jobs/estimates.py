"""Low-cost approximate aggregations with known error bounds, each in one pass over a source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    format_string,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    when,
    year,
    zeroifnull,
)

from martworks.operators import sketches
from martworks.operators.combine import union_with_labels
from martworks.sources.raw import read_source
from martworks.tables.warehouse import Warehouse

JOIN_KEYS = {"raw_orders": ("customer_id",), "raw_sales": ("customer_id", "product_id")}
DISTINCT_KEYS = {"distinct_orders": "order_id", "distinct_customers": "customer_id"}


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find join key values in at least ``min_share`` of a table's rows, without exact counts."""
    hot_keys_by_table = {
        name: sketches.frequent_values(
            read_source(spark, data_dir, name), keys, min_share
        )
        for name, keys in JOIN_KEYS.items()
    }
    return union_with_labels(hot_keys_by_table, "table_name").select(
        concat_ws(".", "table_name", "column_name").alias("key_column"),
        col("value").alias("key_value"),
        "estimated_rows",
        "non_null_rows",
    )


def approx_distinct_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate monthly and overall distinct orders and customers from stored HLL sketches."""
    month = col("order_month")
    period = when(month.isNull(), "unknown").otherwise(
        format_string("%04d-%02d", year(month), F.month(month))
    )
    orders_df = read_source(spark, data_dir, "raw_orders")
    sketches_df = orders_df.groupBy(
        trunc("order_date", "month").alias("order_month")
    ).agg(
        count("*").alias("row_count"),
        *(
            sketches.distinct_sketch(col(key)).alias(name)
            for name, key in DISTINCT_KEYS.items()
        ),
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    published_df = warehouse.publish("intermediate.monthly_order_keys", sketches_df)
    monthly_df = published_df.select(
        period.alias("order_period"), "row_count", *DISTINCT_KEYS
    )
    overall_df = published_df.agg(
        lit("all").alias("order_period"),
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in DISTINCT_KEYS),
    )
    estimates = {name: hll_sketch_estimate(name) for name in DISTINCT_KEYS}
    return monthly_df.unionByName(overall_df).withColumns(estimates)


def approx_amount_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: tuple[int, ...] = (1, 25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate amount percentiles per currency, to detect outliers and choose value ranges."""
    orders = read_source(spark, data_dir, "raw_orders")
    return sketches.approx_quantiles(
        orders, ["currency"], "amount", percents, rank_error
    ).select("currency", "pct", col("value_count").alias("amount_count"), "amount")
