"""Order marts: orders enriched with customer details, and order totals per customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, try_divide

from martworks.operators.combine import union_all
from martworks.operators.skew import skew_join
from martworks.session import partitions_for

ENRICHED_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_name",
    "customer_email",
    "customer_region",
    "order_date",
    "status",
    "amount",
    "currency",
    "updated_at",
)


def customer_orders(
    orders: DataFrame, customers: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Enrich each order with customer details, which are null if no customer matches.

    A duplicate id in ``customers`` fans out its orders; the uniqueness tests are there to
    catch that. ``keep`` lists additional columns of ``orders`` to include in the output.
    """
    return with_customer_details(orders, customers).select(*ENRICHED_COLUMNS, *keep)


def with_customer_details(
    df: DataFrame,
    customers: DataFrame,
    how: str = "left",
    keyed_like: DataFrame | None = None,
    further: Sequence[str] = (),
) -> DataFrame:
    """Join the customer's name, email, region and any columns in ``further`` onto ``df``.

    ``how`` and ``keyed_like`` are passed through to ``skew_join``.
    """
    details = customers.select(
        "customer_id",
        "customer_name",
        col("email").alias("customer_email"),
        col("region").alias("customer_region"),
        *further,
    )
    return skew_join(
        df,
        details,
        ["customer_id"],
        how,
        right_repeats=True,
        keyed_like=keyed_like,
        partitions=partitions_for(df if keyed_like is None else keyed_like),
    )


def orders(staged_orders: DataFrame) -> DataFrame:
    """Aggregate the order count, amounts and maximum order sequence number per customer.

    The maximum of a 1-based sequence equals the order count, so no window is needed.
    With partial aggregation, even a hot customer key shuffles only one row per task.
    """
    return staged_orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        F.sum("amount").alias("total_amount"),
        avg("amount").alias("avg_amount"),
        count("*").alias("max_order_seq"),
    )


def add_orders_to_totals(totals: DataFrame | None, new_orders: DataFrame) -> DataFrame:
    """Add ``new_orders`` to any existing ``totals``, returning only the affected customers."""
    partial_totals = new_orders.selectExpr(
        "customer_id",
        "1 AS order_count",
        "int(amount IS NOT NULL) AS amount_count",
        "amount AS total_amount",
        "order_date AS last_order_date",
        "true AS is_new",
    )
    if totals is not None:
        partial_totals = union_all([partial_totals, totals])
    merged_totals = partial_totals.groupBy("customer_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("order_count", "amount_count", "total_amount")
        ),
        try_divide(F.sum("total_amount"), F.sum("amount_count")).alias("avg_amount"),
        F.max("last_order_date").alias("last_order_date"),
        bool_or("is_new").alias("is_new"),
    )
    return merged_totals.filter("is_new").drop("is_new")
