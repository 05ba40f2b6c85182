"""Record history: SCD Type 2 validity periods and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from martworks.operators.latest import latest_per_key
from martworks.operators.running import (
    Ordering,
    last_non_null,
    next_row,
    previous_row,
    with_running_aggregates,
)


def build_validity_periods(
    versions: DataFrame,
    key: Sequence[str],
    time_column: str,
    tracked: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Return one row per period in which a key's ``tracked`` columns are unchanged.

    Timestamp ties are resolved by highest ``precedence``. Each period runs from ``valid_from``
    (inclusive) to ``valid_to`` (exclusive), which is null for the current period.
    """
    ordering = Ordering.sampled_from(versions, key, [time_column])
    deduplicated = latest_per_key(versions, [*key, time_column], precedence).select(
        *key, time_column, *tracked
    )
    lagged = ordering.annotate(
        ordering.prepared(deduplicated), _previous=previous_row(*tracked)
    )
    changes = lagged.filter(~col("_previous").eqNullSafe(struct(*tracked))).drop(
        "_previous"
    )
    return ordering.annotate(
        ordering.prepared(changes), _next=next_row(time_column)
    ).select(
        *key,
        col(time_column).alias("valid_from"),
        col("_next")[time_column].alias("valid_to"),
        *tracked,
        col("_next").isNull().alias("is_current"),
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    time_column: str,
    precedence: Sequence[str],
    alias: str,
) -> DataFrame:
    """Add the key's latest version at or before each event's time as the struct ``alias``.

    Timestamp ties are resolved by highest ``precedence``. The struct is null if no version
    matches or if the event's key or time is null.

    Events and versions are unioned and sorted, and the latest version is forward-filled. This
    avoids a many-to-many join, so cost scales with the sum of their row counts, not the product.
    """
    value_columns = [column for column in versions.columns if column not in key]
    valid_versions = versions.dropna(subset=[*key, time_column]).select(
        *key,
        time_column,
        lit(False).alias("_is_event"),
        struct(*precedence).alias("_precedence"),
        struct(*value_columns).alias("_version"),
    )
    timeline = events.withColumn("_is_event", lit(True)).unionByName(
        valid_versions, allowMissingColumns=True
    )
    forward_filled = with_running_aggregates(
        timeline,
        key,
        [time_column, "_is_event", "_precedence"],
        **{alias: last_non_null(col("_version"))},
    )
    return forward_filled.filter("_is_event").select(*events.columns, alias)
