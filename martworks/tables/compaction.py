"""Compact a table's small files and merge deltas into fewer, larger files."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martworks.session import run_in_parallel
from martworks.tables.table import Table
from martworks.tables.versions import Draft, Part

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Each part adds a directory listing to every read and, in a keyed table, more rows to join.
MAX_PARTS = 12


@dataclass(frozen=True)
class CompactionStats:
    """Metrics for the parts rewritten by one compaction."""

    row_count: int
    files_before: int
    files_after: int
    bytes_before: int
    bytes_after: int


def compact(
    table: Table,
    target_file_bytes: int = TARGET_FILE_BYTES,
    first_part: int | None = None,
) -> CompactionStats:
    """Rewrite the parts from ``first_part`` onward as one part with files near the target size.

    By default, keyed tables are fully rewritten, while unkeyed tables skip leading parts that
    already have large files. The data is unchanged, and the new version is committed only after
    its row count has been verified.
    """
    version = table.live()
    if first_part is None:
        num_compacted = _count_compacted_parts(version.parts, target_file_bytes)
        first_part = 0 if version.layout.key else num_compacted
    parts = version.parts[first_part:]
    files_before = sum(p.files for p in parts)
    bytes_before = sum(p.size for p in parts)
    if not files_before:
        return CompactionStats(0, 0, 0, 0, 0)

    num_files = min(files_before, math.ceil(bytes_before / target_file_bytes))
    df = table.read(version.as_changes(parts) if first_part else version)
    draft, row_count = run_in_parallel(
        table.spark,
        lambda: _write_in_files(table, df, num_files, first_part == 0),
        df.count,
    )
    if table.read_draft(draft).count() != row_count:
        raise RuntimeError(
            f"{table.name}: the compacted files do not hold {row_count} rows"
        )

    table.switch(
        "compact",
        version.schema,
        [*version.parts[:first_part], draft.part],
        version.notes,
    )
    stats = CompactionStats(
        row_count, files_before, draft.part.files, bytes_before, draft.part.size
    )
    log.info("%s: %s", table.name, stats)
    return stats


def compact_if_due(table: Table, max_parts: int = MAX_PARTS) -> CompactionStats | None:
    """Compact the small parts after the base once there are at least ``max_parts`` of them."""
    head = table.current()
    if head is None:
        return None
    first_small_index = _count_compacted_parts(head.parts[1:], TARGET_FILE_BYTES) + 1
    is_due = len(head.parts) - first_small_index >= max_parts
    return compact(table, first_part=first_small_index) if is_due else None


def _count_compacted_parts(parts: Sequence[Part], target_file_bytes: int) -> int:
    """Count the leading parts whose average file size is at least half the target."""
    is_small = [2 * part.size < part.files * target_file_bytes for part in parts]
    return [*is_small, True].index(True)


def _write_in_files(
    table: Table, rows: DataFrame, num_files: int, is_base: bool
) -> Draft:
    if is_base and table.layout.can_bucket:
        return table.write_base(rows, num_files)
    # Coalescing the input splits of a plain scan avoids a shuffle.
    can_coalesce = not table.layout.key and rows.rdd.getNumPartitions() >= num_files
    return table.write_draft(
        rows.coalesce(num_files) if can_coalesce else rows.repartition(num_files)
    )
