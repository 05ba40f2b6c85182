"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc_nulls_last, row_number

from martworks.operators.combine import join_on_key
from martworks.operators.skew import find_hot_keys
from martworks.session import partitions_for


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the top row for each key by descending ``order``, with nulls last.

    Spark also applies a ``row_number`` filter on the map side, so each task shuffles at most one
    row per key. That requires sorting the task's entire input, so for large tables only hot keys
    are deduplicated this way. The remaining rows are sorted once, after a shuffle with a
    partition count based on the data size.
    """
    if partitions := partitions_for(df):
        if (hot_keys := find_hot_keys(df, key, partitions)) is not None:
            hot_rows, other_rows = (
                join_on_key(df, broadcast(hot_keys), key, how, null_safe=True)
                for how in ("semi", "anti")
            )
            df = other_rows.unionByName(_top_row_per_key(hot_rows, key, order))
        df = df.repartition(partitions, *key)
    return _top_row_per_key(df, key, order)


def _top_row_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(*map(desc_nulls_last, order))
    ranked = df.withColumn("_place", row_number().over(window))
    return ranked.filter(col("_place") == 1).drop("_place")
