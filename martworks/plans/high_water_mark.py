"""Incremental loading by update time, using a high-water mark stored with the table."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit

from martworks.operators.combine import create_literal_df
from martworks.plans.merging import DeliveryMerger
from martworks.session import run_in_parallel
from martworks.sources.deliveries import Feed
from martworks.tables.versions import Version


@dataclass(frozen=True)
class IncrementalLoad:
    """Result of one load: the high-water mark applied and the counts of taken and missed changes."""

    batch_no: int
    mark: datetime | None
    taken: int
    missed: int
    version: Version


def load_above_mark(
    merger: DeliveryMerger, feed: Feed, lookback: timedelta
) -> list[IncrementalLoad]:
    """Merge each pending delivery's changes updated after the high-water mark minus ``lookback``.

    The mark is the latest ``updated_at`` loaded so far. It is stored in the table's commit
    metadata, so it advances atomically with the rows.
    """
    if lookback < timedelta(0):
        raise ValueError(f"the look-back cannot be negative, got {lookback}")
    table = merger.table
    version = merger.table.current()
    pending = merger.pending(feed)
    changes_df = pending.rows.dropna(subset=[*table.layout.key, "updated_at"])
    marks = _compute_high_water_marks(changes_df, pending.batch_numbers, version)
    flagged_df = _flag_taken_changes(
        changes_df, zip(pending.batch_numbers, marks), lookback
    )
    counts, drafts = run_in_parallel(
        table.spark,
        lambda: _count_taken_and_missed(flagged_df),
        lambda: merger.write_drafts(
            dataclasses.replace(pending, rows=flagged_df.filter("_is_taken"))
        ),
    )

    loads = []
    with table.registering_once():
        for delivery, draft, (mark, next_mark) in zip(
            pending.deliveries, drafts, pairwise(marks)
        ):
            version = merger.commit(
                delivery, draft, mark=next_mark and next_mark.isoformat()
            ).after
            taken, missed = counts.get(delivery.batch_no, (0, 0))
            loads.append(
                IncrementalLoad(delivery.batch_no, mark, taken, missed, version)
            )
    return loads


def _compute_high_water_marks(
    changes_df: DataFrame, batches: list[int], version: Version | None
) -> list[datetime | None]:
    """Return the high-water mark before each batch, plus the mark after the last batch.

    A missed change never exceeds the mark, so all marks can be computed before filtering.
    """
    max_updated_at = dict(
        changes_df.groupBy("batch_no").agg(F.max("updated_at")).collect()
    )
    stored_mark = version.notes.get("mark") if version else None
    marks = [datetime.fromisoformat(stored_mark) if stored_mark else None]
    for batch_no in batches:
        marks.append(
            max(filter(None, (marks[-1], max_updated_at.get(batch_no))), default=None)
        )
    return marks


def _flag_taken_changes(
    changes_df: DataFrame,
    marks: Iterable[tuple[int, datetime | None]],
    lookback: timedelta,
) -> DataFrame:
    """Add ``_is_taken`` based on each batch's high-water mark. Broadcasts only one row per batch."""
    marks_df = create_literal_df(
        changes_df.sparkSession, marks, "batch_no int, _mark timestamp_ntz"
    )
    mark = col("_mark")
    is_taken = mark.isNull() | (col("updated_at") > mark - lit(lookback))
    return changes_df.join(broadcast(marks_df), "batch_no").withColumn(
        "_is_taken", is_taken
    )


def _count_taken_and_missed(flagged_df: DataFrame) -> dict[int, tuple[int, int]]:
    distinct_df = flagged_df.select("batch_no", "change_id", "_is_taken").distinct()
    counts_df = distinct_df.groupBy("batch_no").agg(
        count_if("_is_taken"), count_if(~col("_is_taken"))
    )
    return {
        batch_no: (taken, missed) for batch_no, taken, missed in counts_df.collect()
    }
