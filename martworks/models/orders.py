"""Order models: current state, per-customer sequence and status lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct, datediff, lit

from martworks.functions.time import MICROS_PER_HOUR, micros_between
from martworks.operators.latest import latest_per_key
from martworks.operators.quantiles import exact_quantiles
from martworks.operators.running import (
    previous_row,
    row_number,
    running_sum,
    with_running_aggregates,
)
from martworks.sources.raw import ORDERS_SCHEMA

# Sort each customer's orders by date and amount; the id makes the ordering deterministic.
SEQUENCE_ORDER = ("order_date", "amount", "order_id")
SEQUENCE_COLUMNS = ("customer_id", "order_seq", "order_id", "order_date", "amount")
# When deduplicating an order's source rows, keep the one that sorts highest on these columns.
LATEST_RECORD_ORDER = (
    "updated_at",
    "customer_id",
    "order_date",
    "status",
    "amount",
    "currency",
)


def current_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the most recently updated row per non-null order id; other columns break ties."""
    return latest_per_key(
        raw_orders.dropna(subset="order_id"), ["order_id"], LATEST_RECORD_ORDER
    )


def last_delivered_orders(arrived: DataFrame) -> DataFrame:
    """Return each order's last ingested record and its ``change_id``, regardless of update time.

    Input that is not from the change feed has no ``change_id``, so it uses ``current_orders``.
    """
    if "change_id" not in arrived.columns:
        return current_orders(arrived).withColumn("change_id", lit(None).cast("long"))
    valid_orders = arrived.dropna(subset="order_id")
    latest = latest_per_key(valid_orders, ["order_id"], ["batch_no", "change_id"])
    return latest.select(*ORDERS_SCHEMA.names, "change_id")


def order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's orders sequentially as ``order_seq``."""
    projected = orders.select("customer_id", *SEQUENCE_ORDER)
    numbered = with_running_aggregates(
        projected, ["customer_id"], SEQUENCE_ORDER, order_seq=row_number()
    )
    return numbered.select(*SEQUENCE_COLUMNS)


def running_totals(orders: DataFrame) -> DataFrame:
    """Return the order sequence with a running total and the days since the previous order."""
    numbered = with_running_aggregates(
        orders.select("customer_id", *SEQUENCE_ORDER),
        ["customer_id"],
        SEQUENCE_ORDER,
        order_seq=row_number(),
        running_amount=running_sum(col("amount")),
        previous=previous_row("order_date"),
    )
    gap_days = datediff("order_date", "previous.order_date")
    return numbered.select(
        *SEQUENCE_COLUMNS, "running_amount", gap_days.alias("days_since_previous")
    )


def amount_medians(orders: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile order amount per customer and currency."""
    quantiles = exact_quantiles(
        orders, ["customer_id", "currency"], "amount", {"p90_amount": 90}
    )
    return quantiles.withColumnsRenamed(
        {"value_count": "amount_count", "median": "median_amount"}
    )


def status_transitions(order_changes: DataFrame) -> DataFrame:
    """Compute the count and mean duration in hours of each order status transition.

    No deduplication is needed: a redelivered change sorts next to the original and has the same
    status, so it produces no transition.
    """
    changes = order_changes.select("order_id", "updated_at", "change_id", "status")
    with_previous = with_running_aggregates(
        changes.dropna(subset=["order_id", "updated_at"]),
        ["order_id"],
        ["updated_at", "change_id"],
        previous=previous_row("status", "updated_at"),
    )
    previous = col("previous")
    transitions = with_previous.filter(
        previous.isNotNull() & ~previous["status"].eqNullSafe(col("status"))
    )
    elapsed_hours = (
        micros_between(previous["updated_at"], col("updated_at")) / MICROS_PER_HOUR
    )
    return transitions.groupBy(
        previous["status"].alias("from_status"), col("status").alias("to_status")
    ).agg(
        count("*").alias("transitions"),
        count_distinct("order_id").alias("order_count"),
        avg(elapsed_hours).alias("avg_hours"),
    )
