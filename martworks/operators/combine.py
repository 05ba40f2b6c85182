"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(
    dfs: Mapping[str | int, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames, prepending ``label_column`` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions, lit(True))


def join_on_key(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join on ``key`` without duplicating the key columns. With ``null_safe``, null keys match."""
    if not null_safe:
        return left.join(right, list(key), how)
    aliases = {column: f"_right_{column}" for column in key}
    condition = all_of(
        col(column).eqNullSafe(col(alias)) for column, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {c: coalesce(c, alias) for c, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Aggregate in one pass, returning one row per mapping of column names to SQL aggregates."""
    field_lists = (
        ", ".join(f"{sql} AS {name}" for name, sql in spec.items())
        for spec in row_specs
    )
    structs = ", ".join(f"struct({fields})" for fields in field_lists)
    return df.selectExpr(f"array({structs}) AS results").selectExpr("inline(results)")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so no Python worker is needed."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
