"""Reporting marts. Facts are aggregated before joining to avoid skew from hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    trunc,
    when,
)

from martworks.models.customers import get_current_regions


def region_monthly_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders, buyers, cancellations and completed amounts by region, month, currency."""
    status = col("status")
    per_customer = orders.groupBy(
        "customer_id", trunc("order_date", "month").alias("order_month"), "currency"
    ).agg(
        count("*").alias("order_count"),
        count_if(status == "cancelled").alias("cancelled_count"),
        F.sum(when(status == "completed", col("amount"))).alias("completed_amount"),
    )
    return (
        per_customer.join(get_current_regions(customers), "customer_id", "left")
        .groupBy(col("region").alias("customer_region"), "order_month", "currency")
        .agg(
            F.sum("order_count").alias("order_count"),
            count("customer_id").alias("customer_count"),
            F.sum("cancelled_count").alias("cancelled_count"),
            F.sum("completed_amount").alias("completed_amount"),
        )
    )


def top_products(sales: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` products by net units per region and month; ties go to the lower id.

    Spark applies the rank limit within each task before shuffling for the window.
    """
    per_product = (
        sales.dropna(subset=["product_id", "quantity"])
        .groupBy(
            "region", trunc("sale_date", "month").alias("sale_month"), "product_id"
        )
        .agg(
            F.sum("quantity").alias("units"),
            count("*").alias("sale_count"),
            F.sum("total_amount").alias("revenue"),
        )
        .filter(col("units") > 0)
    )
    rank_window = Window.partitionBy("region", "sale_month").orderBy(
        desc("units"), "product_id"
    )
    ranked = per_product.withColumn("product_rank", row_number().over(rank_window))
    return ranked.filter(col("product_rank") <= top_n).select(
        "region",
        "sale_month",
        "product_rank",
        "product_id",
        "units",
        "sale_count",
        "revenue",
    )


def customer_overview(
    customers: DataFrame, orders: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return one row per customer id in any source, with region and order and sales metrics."""
    has_customer_id = col("customer_id").isNotNull()
    customer_regions = get_current_regions(customers).withColumn("is_listed", lit(True))
    order_stats = (
        orders.filter(has_customer_id)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    sales_stats = (
        sales.filter(has_customer_id)
        .groupBy("customer_id")
        .agg(
            count("*").alias("sale_count"),
            F.sum("quantity").alias("units"),
            F.sum("total_amount").alias("sales_amount"),
        )
    )
    return (
        order_stats.join(sales_stats, "customer_id", "full")
        .join(customer_regions, "customer_id", "full")
        .fillna({"is_listed": False, "order_count": 0, "sale_count": 0})
        .select(
            "customer_id",
            "is_listed",
            "region",
            *order_stats.columns[1:],
            *sales_stats.columns[1:],
        )
    )
