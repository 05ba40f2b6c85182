"""Data profiling for table columns and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.types import StringType, StructField

from martworks.functions.text import sql_literal
from martworks.operators.checks import accepted_values, violates_check
from martworks.operators.combine import aggregate_to_rows
from martworks.sources.raw import column_types


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column in one scan: null, blank and exact distinct counts, and ``is_key``."""

    def build_metric_exprs(field: StructField) -> dict[str, str]:
        quoted_name = f"`{field.name}`"
        is_string = isinstance(field.dataType, StringType)
        return {
            "column_name": sql_literal(field.name),
            "row_count": "count(*)",
            "null_count": f"count(*) - count({quoted_name})",
            "distinct_count": f"count(DISTINCT {quoted_name})",
            "blank_count": (
                f"count_if(trim({quoted_name}) = '')" if is_string else "bigint(NULL)"
            ),
            "max_length": f"max(length({quoted_name}))" if is_string else "int(NULL)",
            "is_key": f"count(DISTINCT {quoted_name}) = count(*)",
        }

    return aggregate_to_rows(df, map(build_metric_exprs, df.schema))


def build_column_inventory(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, data type, row count and null count."""
    metric_exprs = (
        {
            "column_name": sql_literal(name),
            "column_no": str(position),
            "data_type": sql_literal(data_type),
            "row_count": "count(*)",
            "null_count": f"count(*) - count(`{name}`)",
        }
        for position, (name, data_type) in enumerate(column_types(df.schema), start=1)
    )
    return aggregate_to_rows(df, metric_exprs)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate non-null keys, distinguishing exact duplicates from conflicting rows."""
    variants_df = df.dropna(subset=key).groupBy(*df.columns).agg(count("*").alias("_n"))
    return (
        variants_df.groupBy(col(key).alias("key_value"))
        .agg(F.sum("_n").alias("n_records"), count("*").alias("n_variants"))
        .filter(col("n_records") > 1)
        .withColumn("conflicting", col("n_variants") > 1)
    )


def profile_key_skew(
    df: DataFrame, key: str, share_threshold: float, skew_factor: float
) -> DataFrame:
    """Return each key's row count, share of the table, ratio to the median, and hot key flag.

    The exact median is cheap: it needs one counter per distinct group size, and n rows
    produce fewer than sqrt(2n) distinct sizes.
    """
    key_counts_df = df.groupBy(key).agg(count("*").alias("row_count"))
    stats_df = key_counts_df.agg(
        struct(F.sum("row_count").alias("total"), F.median("row_count").alias("median"))
    )
    row_count = col("row_count")
    median = col("_overall.median")
    share = row_count / col("_overall.total")
    return key_counts_df.withColumn("_overall", stats_df.scalar()).select(
        key,
        "row_count",
        share.alias("share"),
        (row_count / median).alias("times_median"),
        ((share >= share_threshold) | (row_count >= skew_factor * median)).alias(
            "is_hot"
        ),
    )


def find_invalid_statuses(orders: DataFrame, accepted: tuple[str, ...]) -> DataFrame:
    """Return each status not in ``accepted`` with its row count, share and order date range."""
    invalid_df = orders.filter(violates_check(accepted_values("status", accepted)))
    status_counts_df = invalid_df.groupBy("status").agg(
        count("*").alias("n_records"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    share = col("n_records") / orders.agg(count("*")).scalar()
    return status_counts_df.select(
        "status",
        "n_records",
        share.alias("share"),
        "first_order_date",
        "last_order_date",
    )
