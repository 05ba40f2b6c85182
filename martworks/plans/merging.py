"""Upsert deliveries from a change feed into a keyed table.

Each delivery is committed together with its id, so merges are idempotent and an interrupted
series of merges can safely be restarted.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lag,
    lit,
    struct,
    zeroifnull,
)

from martworks.operators.checks import count_key_violations
from martworks.operators.combine import union_all, union_with_labels
from martworks.operators.latest import latest_per_key
from martworks.session import run_in_parallel
from martworks.sources.deliveries import Delivery, Feed
from martworks.tables.compaction import compact_if_due
from martworks.tables.table import TableNotFoundError, Table
from martworks.tables.versions import Draft, Version

log = logging.getLogger(__name__)

INITIAL_LOAD = "start"
# Precedence columns that prevent a stale change from overwriting a newer row.
LATEST_UPDATE_ORDER = ("updated_at", "change_id")


@dataclass(frozen=True)
class MergeResult:
    """One committed merge. ``before`` is None if the merge created the table."""

    delivery: Delivery
    before: Version | None
    after: Version


@dataclass(frozen=True)
class RejectedDelivery:
    """A delivery rejected because of null or duplicate keys."""

    batch_no: int
    null_keys: int
    repeated_keys: int


@dataclass(frozen=True)
class DeliveryMerger:
    """Merges deliveries into ``table``, storing ``columns`` of the latest change per key."""

    table: Table
    columns: Sequence[str | Column]
    # Quarantine table for rows that cannot be merged because their key is null.
    keyless: Table | None = None
    # Stored columns on which a change must rank above the existing row to replace it (nulls lowest).
    # If empty, the last delivery wins.
    precedence: Sequence[str] = ()

    def pending(self, feed: Feed) -> Feed:
        """Return the deliveries that have not been loaded into the table yet."""
        return feed.pending(self.table.loads())

    def standing_changes(
        self, changes_df: DataFrame, per: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate to the latest change per key, ordered by precedence (if any), then arrival."""
        layout = self.table.layout
        order_by = list(dict.fromkeys([*self.precedence, "change_id"]))
        keyed_df = changes_df.dropna(subset=list(layout.key))
        return latest_per_key(keyed_df, [*per, *layout.key], order_by).select(
            *per, *self.columns
        )

    def write_drafts(self, feed: Feed) -> list[Draft]:
        """Write each delivery's deduplicated changes as a draft, all in one pass."""
        changes_df = feed.rows.withColumn("_batch_no", col("batch_no"))
        latest_df = self.standing_changes(changes_df, per=["_batch_no"])
        batches = feed.batch_numbers
        return self.table.write_drafts(
            self._winners(latest_df, changes_df), "_batch_no", batches
        )

    def winning_changes(self, changes_df: DataFrame) -> DataFrame:
        """Return the rows to merge for a single batch of changes."""
        latest_df = self.standing_changes(changes_df).withColumn("_batch_no", lit(0))
        return self._winners(latest_df, changes_df).drop("_batch_no")

    def _winners(self, latest_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Keep only changes with higher precedence than the stored row and all earlier batches.

        Precedence is resolved once at write time, so readers only need the last write of each key.
        """
        if not self.precedence:
            return latest_df
        if self.table.exists():
            latest_df = union_all([latest_df, self.table.look_up(changes_df)])
        rank = struct(*self.precedence)
        window = Window.partitionBy(*self.table.layout.key).orderBy("_batch_no")
        max_prior_rank = F.max(rank).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = latest_df.withColumn(
            "_wins", coalesce(rank > max_prior_rank, lit(True))
        )
        return flagged_df.filter(col("_wins") & col("_batch_no").isNotNull()).drop(
            "_wins"
        )

    def merge_all(
        self,
        feed: Feed,
        initial_df: DataFrame | None = None,
        after_commit: Callable[[], None] = lambda: None,
    ) -> list[MergeResult]:
        """Merge pending deliveries in order, first loading ``initial_df`` if the table is missing.

        ``initial_df`` must have unique keys. Use ``after_commit`` to refresh downstream tables.
        All drafts are written in one pass, so only the commits run sequentially.
        """
        table, pending = self.table, self.pending(feed)

        def load_initial_snapshot() -> None:
            if initial_df is not None and not table.exists():
                table.merge(table.write_base(initial_df), [INITIAL_LOAD])

        def initialize_and_refresh() -> None:
            load_initial_snapshot()
            if table.exists():
                after_commit()

        merges = []
        with table.registering_once():
            if self.precedence:
                load_initial_snapshot()
            drafts, _, _ = run_in_parallel(
                table.spark,
                lambda: self.write_drafts(pending),
                lambda: self._set_aside_keyless(pending),
                initialize_and_refresh,
            )
            with table.expecting(drafts):
                for delivery, draft in zip(pending.deliveries, drafts):
                    merges.append(self.commit(delivery, draft))
                    after_commit()
        return merges

    def commit(self, delivery: Delivery, draft: Draft, **notes: Any) -> MergeResult:
        """Commit a delivery's draft together with its load ids and metadata."""
        notes = {
            "batch_no": delivery.batch_no,
            "null_key_rows": delivery.null_key_rows,
            **notes,
        }
        before = self.table.current()
        after = self.table.merge(draft, delivery.loads, notes)
        log.info("%s: %d rows have no key", delivery.load_id, delivery.null_key_rows)
        compact_if_due(self.table)
        return MergeResult(delivery, before, after)

    def _set_aside_keyless(self, feed: Feed) -> None:
        if self.keyless is None:
            return
        pending = feed.pending(self.keyless.loads())
        affected = pending.only(lambda delivery: delivery.null_key_rows > 0)
        null_key_df = affected.rows.filter(isnull(feed.key)).withColumn(
            "_batch_no", col("batch_no")
        )
        drafts = self.keyless.write_drafts(
            null_key_df, "_batch_no", affected.batch_numbers
        )
        with self.keyless.registering_once():
            for delivery, draft in zip(affected.deliveries, drafts):
                self.keyless.append(draft, delivery.loads)


def validate_delivery_keys(feed: Feed) -> tuple[Feed, list[RejectedDelivery]]:
    """Return the deliveries with no null or duplicate keys, and a rejection for each of the rest."""
    violations_df = count_key_violations(feed.rows, [feed.key], per=["batch_no"])
    invalid_df = violations_df.filter(
        (col("null_keys") > 0) | (col("repeated_keys") > 0)
    )
    rejections = {
        row.batch_no: RejectedDelivery(*row) for row in sorted(invalid_df.collect())
    }
    for rejection in rejections.values():
        log.warning("%s", rejection)
    return feed.only(lambda delivery: delivery.batch_no not in rejections), list(
        rejections.values()
    )


def compute_merge_metrics(
    table: Table, merges: Sequence[MergeResult]
) -> list[tuple[int, int, int]]:
    """Return the inserted, updated and unchanged key counts for each merge in a series.

    In a table without precedence, each merged row replaces the previous row for its key, so one
    window over the whole series finds all replaced rows. A key has at most one row per merge.
    """
    if not merges:
        return []
    step_dfs = dict(
        enumerate(table.scan(m.after.schema, m.after.parts[-1:]) for m in merges)
    )
    if merges[0].before:
        step_dfs[-1] = table.read(merges[0].before)
    row = struct(*merges[0].after.schema.names)
    previous_row = lag(row).over(Window.partitionBy(*table.layout.key).orderBy("_step"))
    compared_df = union_with_labels(step_dfs, "_step").select(
        "_step", (previous_row == row).alias("is_same")
    )
    is_same = col("is_same")
    metrics_df = compared_df.groupBy("_step").agg(
        *map(count_if, (is_same.isNull(), ~is_same, is_same))
    )
    metrics_by_step = {step: tuple(counts) for step, *counts in metrics_df.collect()}
    return [metrics_by_step.get(step, (0, 0, 0)) for step in range(len(merges))]


def write_draft_with_merge_count(
    merger: DeliveryMerger, changes_df: DataFrame, version: Version
) -> Draft:
    """Write a delivery's draft, incrementing each key's ``merge_count`` from its value in ``version``."""
    table = merger.table
    key = list(merger.table.layout.key)
    counts_df = table.read(version).select(*key, "merge_count")
    joined_df = merger.standing_changes(changes_df).join(counts_df, key, "left")
    return table.write_draft(
        joined_df.withColumn("merge_count", zeroifnull("merge_count") + 1)
    )


def merge_and_count(merger: DeliveryMerger, feed: Feed) -> None:
    """Merge pending deliveries, tracking in ``merge_count`` how many contained each key."""
    table = merger.table
    with table.registering_once():
        table.create(
            feed.rows.select(*merger.columns, lit(0).alias("merge_count")).schema
        )
        for delivery in merger.pending(feed).deliveries:
            draft = write_draft_with_merge_count(
                merger, feed.rows_of(delivery), table.live()
            )
            merger.commit(delivery, draft)


def version_after_batch(table: Table, batch_no: int) -> Version:
    """Return the last version committed before any batch later than ``batch_no`` was merged."""
    as_of_version = None
    for version in table.history():
        if version.notes.get("batch_no", batch_no) > batch_no:
            break
        as_of_version = version
    if as_of_version is None:
        raise TableNotFoundError(f"{table.name} has no version as of batch {batch_no}")
    return as_of_version
