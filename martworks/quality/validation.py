"""Post-load validation of tables as consumers see them through the catalog."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from martworks.functions.time import timestamp_ntz_literal
from martworks.operators.combine import all_of, create_literal_df
from martworks.quality.timeliness import latest_update


def validate_load(
    spark: SparkSession,
    table_name: str,
    expected_schema: StructType,
    now: datetime,
    max_age: timedelta,
) -> DataFrame:
    """Check that ``database.table`` is registered, non-empty, fresh and has the expected schema.

    Returns one row. A missing database, table or column fails a check instead of raising.
    """
    schema_exists = spark.catalog.databaseExists(table_name.rpartition(".")[0])
    is_registered = schema_exists and spark.catalog.tableExists(table_name)
    df = (
        spark.table(table_name)
        if is_registered
        else create_literal_df(spark, [], "updated_at timestamp_ntz")
    )
    columns_match = (
        is_registered and df.schema.simpleString() == expected_schema.simpleString()
    )
    if ("updated_at", "timestamp_ntz") not in df.dtypes:
        df = df.withColumn("updated_at", lit(None).cast("timestamp_ntz"))

    is_fresh = coalesce(
        latest_update(now) >= timestamp_ntz_literal(now - max_age), lit(False)
    )
    metrics_df = df.agg(
        lit(schema_exists).alias("schema_exists"),
        lit(is_registered).alias("table_registered"),
        lit(columns_match).alias("columns_match"),
        count("*").alias("row_count"),
        latest_update(now).alias("latest_updated_at"),
        is_fresh.alias("is_fresh"),
    )
    checks = [
        col("schema_exists"),
        col("table_registered"),
        col("columns_match"),
        col("row_count") > 0,
        col("is_fresh"),
    ]
    return metrics_df.withColumns(
        {"validation_checks": lit(len(checks)), "all_passed": all_of(checks)}
    )
