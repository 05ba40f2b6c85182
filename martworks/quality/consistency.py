"""Consistency checks across related columns and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from martworks.operators.combine import union_with_labels

# Half a cent, plus a relative tolerance for floating-point error caused by summation order.
AMOUNT_TOLERANCE = 0.005
RELATIVE_TOLERANCE = 1e-9


def find_sales_total_mismatches(
    sales: DataFrame, tolerance: float = AMOUNT_TOLERANCE
) -> DataFrame:
    """Return sales whose total differs from quantity * unit price by more than ``tolerance``."""
    expected = col("quantity") * col("unit_price")
    return sales.filter(F.abs(col("total_amount") - expected) > tolerance).select(
        "sale_id",
        "quantity",
        "unit_price",
        "total_amount",
        expected.alias("expected_amount"),
    )


def find_orphan_customers(
    orders: DataFrame,
    sales: DataFrame,
    customers: DataFrame,
    customer_changes: DataFrame,
) -> DataFrame:
    """Return customer IDs in orders or sales that are missing from ``customers``.

    Includes the first change batch that contains each ID, if any. A single aggregation over
    the union of all four tables avoids three joins on a skewed key.
    """
    combined_df = union_with_labels(
        {
            "order": orders.select("customer_id"),
            "sale": sales.select("customer_id"),
            "customer": customers.select("customer_id"),
            "change": customer_changes.select("customer_id", "batch_no"),
        },
        "source",
    )
    source = col("source")
    return (
        combined_df.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            count_if(source == "order").alias("order_rows"),
            count_if(source == "sale").alias("sale_rows"),
            F.min("batch_no").alias("first_batch_no"),
            bool_or(source == "customer").alias("is_listed"),
        )
        .filter(~col("is_listed") & (col("order_rows") + col("sale_rows") > 0))
        .drop("is_listed")
    )


def compute_join_fanout(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count orders by their number of matching customer rows, without running the join."""
    customer_id = col("customer_id")
    source = col("source")
    combined_df = union_with_labels(
        {
            "order": orders.select(customer_id),
            "customer": customers.select(customer_id).filter(customer_id.isNotNull()),
        },
        "source",
    )
    key_counts_df = combined_df.groupBy(customer_id).agg(
        count_if(source == "order").alias("n"),
        count_if(source == "customer").alias("matches"),
    )
    return (
        key_counts_df.filter(col("n") > 0)
        .groupBy("matches")
        .agg(
            F.sum("n").alias("order_rows"),
            F.sum(when(customer_id.isNull(), col("n")).otherwise(0)).alias(
                "null_id_rows"
            ),
            count(customer_id).alias("customer_ids"),
        )
        .withColumn("mart_rows", col("order_rows") * greatest("matches", lit(1)))
    )


def reconcile(order_totals: DataFrame, enriched_orders: DataFrame) -> DataFrame:
    """Reconcile the two marts by customer. A customer missing from either is a mismatch."""
    totals_df = order_totals.select("customer_id", "order_count", "total_amount")
    enriched_totals_df = enriched_orders.groupBy(
        col("customer_id").alias("enriched_id")
    ).agg(count("*").alias("enriched_rows"), F.sum("amount").alias("enriched_amount"))
    total = col("total_amount")
    enriched_total = col("enriched_amount")
    is_close = F.abs(
        total - enriched_total
    ) <= AMOUNT_TOLERANCE + RELATIVE_TOLERANCE * F.abs(total)
    is_match = (col("order_count") == col("enriched_rows")) & (
        total.eqNullSafe(enriched_total) | is_close
    )
    join_condition = col("customer_id").eqNullSafe(col("enriched_id"))
    return totals_df.join(enriched_totals_df, join_condition, "full").select(
        coalesce("customer_id", "enriched_id").alias("customer_id"),
        "order_count",
        "total_amount",
        "enriched_rows",
        "enriched_amount",
        coalesce(is_match, lit(False)).alias("agrees"),
    )
