"""Read the row-level changes between two versions of a table.

If ``pending_parts`` (the parts to be merged next) are given, their changes are included too. Each
write is then a separate step, and ``STEP_COLUMN`` holds each row's zero-based step index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from martworks.operators.combine import join_on_key
from martworks.session import partitions_for
from martworks.tables.table import Table
from martworks.tables.versions import Layout, Part, Version

STEP_COLUMN = "_step"


def read_before_and_after_rows(
    table: Table, before: Version, after: Version, pending_parts: Sequence[Part] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the pre-images and post-images of the keys written in versions ``(before, after]``.

    The keys come from the intervening writes, which avoids a full diff of the two versions.
    """
    if before.number > after.number:
        raise ValueError(
            f"version {before.number} is not before version {after.number}"
        )
    layout = after.layout
    written_parts = list_written_parts(table, before.number, after)
    if not written_parts:
        return table.read(before).limit(0), table.read(after).limit(0)
    if not layout.key or was_rebuilt(table, before.number, after):
        return table.read(before), table.read(after)

    stored_df = table.look_up_replaced([*written_parts, *pending_parts], before)
    merged_df = read_merged_rows(table, before.number, after, pending_parts)
    if pending_parts:
        preimage_df = _superseded_rows_by_step(stored_df, merged_df, layout)
    else:
        keys_df = table.scan(after.schema, written_parts).select(*layout.key)
        preimage_df = join_on_key(
            stored_df, keys_df, layout.key, "semi", null_safe=True
        )
    return preimage_df, merged_df.filter(layout.is_live)


def read_merged_rows(
    table: Table, since: int, until: Version, pending_parts: Sequence[Part] = ()
) -> DataFrame:
    """Return the latest rows for each key merged after version ``since``, including tombstones.

    If the table has no key or was rebuilt in that range, return all of its rows.
    """
    if not until.layout.key or was_rebuilt(table, since, until):
        return table.read(until)
    written_parts = list_written_parts(table, since, until)
    if pending_parts:
        return table.scan_numbered(until, [*written_parts, *pending_parts], STEP_COLUMN)
    return (
        table.read(until.as_changes(written_parts))
        if written_parts
        else table.read(until).limit(0)
    )


def in_steps(changes: DataFrame) -> DataFrame:
    """Add ``STEP_COLUMN`` if it is missing. Changes read without pending parts are all step 0."""
    return (
        changes
        if STEP_COLUMN in changes.columns
        else changes.withColumn(STEP_COLUMN, lit(0))
    )


def read_appended_rows(table: Table, since: int, until: Version) -> DataFrame:
    """Return the rows appended in versions ``(since, until]``."""
    versions = _list_write_versions(table, since, until)
    if any(version.operation in ("replace", "merge") for version in versions):
        raise ValueError(f"{table.name} was not only appended to since version {since}")
    return table.scan(until.schema, [version.parts[-1] for version in versions])


def was_rebuilt(table: Table, since: int, until: Version) -> bool:
    """Return whether the table was fully replaced in versions ``(since, until]``."""
    return any(
        version.operation == "replace"
        for version in _list_write_versions(table, since, until)
    )


def list_written_parts(table: Table, since: int, until: Version) -> list[Part]:
    """Return the part added by each write in versions ``(since, until]``, oldest first."""
    return [version.parts[-1] for version in _list_write_versions(table, since, until)]


def _superseded_rows_by_step(
    stored_df: DataFrame, merged_df: DataFrame, layout: Layout
) -> DataFrame:
    """Return superseded rows, excluding tombstones, tagged with the step that supersedes them."""
    history_df = stored_df.withColumn(STEP_COLUMN, lit(-1)).unionByName(merged_df)
    if num_partitions := partitions_for(merged_df):
        history_df = history_df.repartition(num_partitions, *layout.key)
    latest_first = Window.partitionBy(*layout.key).orderBy(desc(STEP_COLUMN))
    next_step = F.min(STEP_COLUMN).over(
        latest_first.rangeBetween(Window.unboundedPreceding, -1)
    )
    return history_df.withColumn(STEP_COLUMN, next_step).filter(
        f"{STEP_COLUMN} IS NOT NULL AND {layout.is_live}"
    )


def _list_write_versions(table: Table, since: int, until: Version) -> list[Version]:
    """Return the versions in ``(since, until]``, excluding compactions.

    The rows added by each version are in its last part.
    """
    versions = (table.version(number) for number in range(since + 1, until.number + 1))
    return [version for version in versions if version.operation != "compact"]
