"""Scan-time pruning of large tables to skip rows unaffected by a change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from martworks.functions.text import quote_column_names
from martworks.operators.combine import join_on_key
from martworks.session import fits_broadcast

# Maximum bitmap size, one 64-bit word per row. A million keys give a 0.7% false positive rate.
BITMAP_WORDS = 2**21


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df`` (null-safe), without shuffling ``df``.

    If the keys are too large to broadcast, they are hashed into a fixed-size bitmap that is
    broadcast instead. The result may then include false positives.
    """
    keys_df = keys_df.select(*key)
    if fits_broadcast(keys_df):
        return join_on_key(df, broadcast(keys_df), key, "semi", null_safe=True)
    word_index, bit_mask = map(expr, bitmap_position_sql(key))
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap), is_set, "semi")


def bitmap_position_sql(key: Sequence[str]) -> tuple[str, str]:
    """Return SQL expressions for a key's word index and bit mask in the bitmap."""
    bit_index = f"pmod(xxhash64({quote_column_names(key)}), {64 * BITMAP_WORDS})"
    return f"{bit_index} div 64", f"shiftleft(1L, int({bit_index} % 64))"
