"""Synthetic orders with one hot customer key, for testing how a cluster handles data skew."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    greatest,
    length,
    lit,
    lpad,
    rand,
    rint,
    when,
)

# Workload distribution: one order in 20 gets a cold customer key, and the rest get the hot key.
DEFAULT_ORDER_COUNT = 50_000_000
HOT_CUSTOMER_ID = "C000-HOT"
COLD_KEY_INTERVAL = 20
COLD_ID_RANGE = 1000
ORDER_ID_DIGITS = 12
START_DATE = date(2024, 1, 1)
DATE_RANGE_DAYS = 365
STATUS_CYCLE = ("completed", "pending", "cancelled")
MAX_AMOUNT = 500
CURRENCY = "USD"
# Prime step size, in cents, used to cycle deterministic amounts through their range.
CENTS_STEP = 7919

ROWS_PER_TASK = 5_000_000


def skewed_orders(
    spark: SparkSession,
    num_orders: int = DEFAULT_ORDER_COUNT,
    deterministic: bool = False,
) -> DataFrame:
    """Generate ``num_orders`` orders on the executors, 95% of them for a single customer.

    Amounts are random, so materialize the orders before building multiple tables from them, or
    set ``deterministic`` to derive each amount from the row id.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_orders // ROWS_PER_TASK
    )
    row_id = col("id")
    cold_customer_id = concat(lit("C"), (row_id % COLD_ID_RANGE).cast("string"))
    order_date = date_add(lit(START_DATE), (row_id % DATE_RANGE_DAYS).cast("int"))
    return spark.range(num_orders, numPartitions=num_partitions).select(
        _format_order_id(row_id).alias("order_id"),
        when(row_id % COLD_KEY_INTERVAL == 0, cold_customer_id)
        .otherwise(HOT_CUSTOMER_ID)
        .alias("customer_id"),
        order_date.alias("order_date"),
        lit(list(STATUS_CYCLE))[(row_id % len(STATUS_CYCLE)).cast("int")].alias(
            "status"
        ),
        (_generate_cents(row_id, deterministic) / 100).alias("amount"),
        lit(CURRENCY).alias("currency"),
        order_date.cast("timestamp_ntz").alias("updated_at"),
    )


def _format_order_id(row_id: Column) -> Column:
    # A fixed-width lpad would truncate longer numbers and produce duplicate ids.
    digits = row_id.cast("string")
    width = greatest(length(digits), lit(ORDER_ID_DIGITS))
    return concat(lit("O"), lpad(digits, width, "0"))


def _generate_cents(row_id: Column, deterministic: bool) -> Column:
    max_cents = MAX_AMOUNT * 100
    return (
        row_id * CENTS_STEP % max_cents if deterministic else rint(rand() * max_cents)
    )
