"""Hot key detection and salted joins for skewed data.

Hot keys are detected by sampling. The sample only affects how work is distributed across tasks,
never which rows are processed, so results are exact for any sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from martworks.operators.combine import join_on_key
from martworks.session import fits_broadcast, shuffle_partitions, run_in_parallel

# Number of logical slices per shuffle partition. A key is hot when it fills more than one
# slice. Using several slices per partition lets hash partitioning balance the load.
SLICES_PER_PARTITION = 8
SAMPLED_ROWS_PER_SLICE = 32
MIN_SLICE_ROWS_SETTING = "spark.martworks.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000


def sample_for_slicing(
    df: DataFrame, min_slice_rows: int | None = None, partitions: int | None = None
) -> DataFrame | None:
    """Sample about ``SAMPLED_ROWS_PER_SLICE`` rows per slice, or return None for a small table.

    The sample size is bounded by the shuffle partition count regardless of data volume, as is
    anything collected or broadcast from it. For wide or expensive rows, override the session
    defaults with a smaller ``min_slice_rows`` or more ``partitions``.
    """
    spark = df.sparkSession
    num_slices = SLICES_PER_PARTITION * (partitions or shuffle_partitions(spark))
    if min_slice_rows is None:
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
    row_count = df.count()
    if row_count <= min_slice_rows:
        return None
    rows_per_slice = max(min_slice_rows, row_count / num_slices)
    return df.sample(min(1.0, SAMPLED_ROWS_PER_SLICE / rows_per_slice), seed=0)


def find_hot_keys(
    df: DataFrame, key: Sequence[str], partitions: int | None = None
) -> DataFrame | None:
    """Return keys larger than one slice with their ``_slices`` count, or None if there are none.

    There are fewer hot keys than slices. The result is collected to the driver so that every
    plan using it sees the same keys.
    """
    sample = sample_for_slicing(df.select(*key), partitions=partitions)
    if sample is None:
        return None
    num_slices = ceil(count("*") / SAMPLED_ROWS_PER_SLICE).cast("int")
    hot_keys = (
        sample.groupBy(*key).agg(num_slices.alias("_slices")).filter(col("_slices") > 1)
    )
    arrow_table = hot_keys.toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table, hot_keys.schema)
        if arrow_table.num_rows
        else None
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    right_repeats: bool = False,
    keyed_like: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, spreading each hot key of ``left``, including null, across tasks.

    If the right side is small enough, Spark is left to broadcast it. Otherwise each hot key is
    salted: its left rows are distributed across several salts and its right rows are replicated
    for each. Set ``right_repeats`` if the right side has duplicate keys to salt its hot keys too.
    All other keys are joined as usual, and the result equals that of a plain join.

    If ``left`` is expensive to compute, pass a DataFrame with the same key distribution as
    ``keyed_like`` for hot key detection. ``partitions`` overrides the session's shuffle partition
    count for joins that are not null-safe.
    """
    if how not in ("inner", "left") and (right_repeats or how not in ("semi", "anti")):
        raise ValueError(f"salting would change the result of this {how} join")
    if fits_broadcast(right):
        return join_on_key(left, right, key, how, null_safe)

    left_hot_keys, right_hot_keys = run_in_parallel(
        left.sparkSession,
        lambda: find_hot_keys(
            left if keyed_like is None else keyed_like, key, partitions
        ),
        lambda: (
            find_hot_keys(right.dropna(subset=list(key)), key)
            if right_repeats
            else None
        ),
    )
    salt_columns = []
    if left_hot_keys is not None:
        left, right = _add_salt(left, right, left_hot_keys, key, "_left_salt")
        salt_columns.append("_left_salt")
    if right_hot_keys is not None:
        right, left = _add_salt(right, left, right_hot_keys, key, "_right_salt")
        salt_columns.append("_right_salt")
    if partitions and not null_safe:
        left, right = (
            side.repartition(partitions, *key, *salt_columns) for side in (left, right)
        )
    if right_hot_keys is None:
        return join_on_key(left, right, [*key, *salt_columns], how, null_safe).drop(
            *salt_columns
        )

    right = right.withColumn("_matched", lit(True))
    joined = join_on_key(left, right, [*key, *salt_columns], how, null_safe)
    # A right-side hot key always has matches, so drop null-padded rows from unmatched salts.
    return joined.filter(col("_matched") | (col("_right_salt") == 0)).drop(
        "_matched", *salt_columns
    )


def _add_salt(
    skewed: DataFrame,
    replicated: DataFrame,
    hot_keys: DataFrame,
    key: Sequence[str],
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_column`` to both sides. Salts start at 1 for hot keys and are 0 otherwise."""
    # The partition id spreads even identical rows, and a non-key column spreads rows within a
    # partition. Unlike a random salt, this is deterministic across task retries.
    hash_columns = [column for column in skewed.columns if column not in key][:1]
    row_hash = F.hash(spark_partition_id(), *hash_columns)
    row_salt = coalesce(pmod(row_hash, "_slices") + 1, lit(0))
    all_salts = explode(coalesce(sequence(lit(1), "_slices"), lit([0])))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = join_on_key(df, broadcast(hot_keys), key, "left", null_safe=True)
        return joined.withColumn(salt_column, salt).drop("_slices")

    return with_salt(skewed, row_salt), with_salt(replicated, all_salts)
