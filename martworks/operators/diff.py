"""Row-level diff between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from martworks.functions.text import concat_matching_names
from martworks.operators.combine import join_on_key


def diff_rows(
    before: DataFrame, after: DataFrame, key: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return one row per inserted, updated or deleted key. Keys must be unique on both sides.

    The result has the key, ``change_kind``, ``changed_columns`` for updates, and the non-key
    columns in the structs ``old`` and ``new``. Null values compare equal; null keys match only
    with ``null_safe``.
    """
    value_columns = [column for column in after.columns if column not in key]
    old = before.select(*key, struct(*value_columns).alias("old"))
    new = after.select(*key, struct(*value_columns).alias("new"))
    joined = join_on_key(new, old, key, "full", null_safe=null_safe)

    changed_columns = concat_matching_names(
        {c: ~col("old")[c].eqNullSafe(col("new")[c]) for c in value_columns}
    )
    change_kind = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .otherwise("updated")
    )
    return joined.filter(~col("old").eqNullSafe(col("new"))).select(
        *key,
        change_kind.alias("change_kind"),
        when(change_kind == "updated", changed_columns).alias("changed_columns"),
        "old",
        "new",
    )
