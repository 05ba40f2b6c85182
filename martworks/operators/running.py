"""Exact, skew-tolerant window functions that do not require a key to fit in one task.

A window partitioned by key sends all rows of a key to one task, and adaptive execution cannot
split it. This module splits each hot key into slices, or contiguous ranges of its sort order:

1. The slice boundaries (cut points) of each hot key are estimated from a sample.
2. The window is partitioned by (key, slice), so the slices are sorted by different tasks.
3. Each slice is also aggregated on the map side into one small summary row. A window over the
   summaries computes each slice's carry from other slices, such as the number of preceding rows.

The rows are shuffled once. Without hot keys, the plan is a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from martworks.functions.text import quote_column_names
from martworks.operators.combine import join_on_key
from martworks.operators.skew import SAMPLED_ROWS_PER_SLICE, sample_for_slicing
from martworks.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A window function over a key's ordered rows, decomposed so it can be computed in slices."""

    # Computes the slice-local value, given the slice's ordered window.
    within: Callable[[WindowSpec], Column]
    # Aggregates a slice into its summary, given the rows' sort key.
    summary: Callable[[Column], Column]
    # Computes a slice's carry, given the summaries and the ordered window over the slices.
    carry: Callable[[Column, WindowSpec], Column]
    # Combines the slice-local value with the carry, which may be null, into the final value.
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add(own: Column, carried: Column) -> Column:
    return coalesce(own + carried, own, carried)


def row_number() -> RunningAggregate:
    """Return the 1-based row number as a ``bigint``. Tied rows get consecutive numbers."""
    return RunningAggregate(
        within=lambda window: F.row_number().over(window).cast("long"),
        summary=lambda sort_key: count("*"),
        carry=lambda counts, window: F.sum(counts).over(_preceding_frame(window)),
        combine=_add,
    )


def row_count() -> RunningAggregate:
    """Return the total row count for the key."""
    return RunningAggregate(
        within=lambda window: count("*").over(_unbounded_frame(window)),
        summary=lambda sort_key: count("*"),
        carry=lambda counts, window: F.sum(counts).over(_unbounded_frame(window)),
        combine=lambda own, total: coalesce(total, own),
    )


def running_sum(value: Column) -> RunningAggregate:
    """Return the sum of non-null values up to and including the current row."""
    return RunningAggregate(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(_preceding_frame(window)),
        combine=_add,
    )


def running_max(value: Column) -> RunningAggregate:
    """Return the maximum non-null value up to and including the current row."""
    return RunningAggregate(
        within=lambda window: F.max(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.max(value),
        carry=lambda maxima, window: F.max(maxima).over(_preceding_frame(window)),
        combine=greatest,
    )


def last_non_null(value: Column) -> RunningAggregate:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return RunningAggregate(
        within=lambda window: last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda last_values, window: last(last_values, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=coalesce,
    )


def first_row(*columns: str) -> RunningAggregate:
    """Return a struct of ``columns`` from the key's first row."""
    return RunningAggregate(
        within=lambda window: F.first(struct(*columns)).over(_cumulative_frame(window)),
        summary=lambda sort_key: min_by(struct(*columns), sort_key),
        carry=lambda first_rows, window: F.first(first_rows).over(
            _cumulative_frame(window)
        ),
        combine=lambda own, first: coalesce(first, own),
    )


def previous_row(*columns: str) -> RunningAggregate:
    """Return a struct of ``columns`` from the previous row, or null for a key's first row."""
    return RunningAggregate(
        within=lambda window: lag(struct(*columns)).over(window),
        summary=lambda sort_key: max_by(struct(*columns), sort_key),
        carry=lambda last_rows, window: lag(last_rows).over(window),
        combine=coalesce,
    )


def next_row(*columns: str) -> RunningAggregate:
    """Return a struct of ``columns`` from the next row, or null for a key's last row."""
    return RunningAggregate(
        within=lambda window: lead(struct(*columns)).over(window),
        summary=lambda sort_key: min_by(struct(*columns), sort_key),
        carry=lambda first_rows, window: lead(first_rows).over(window),
        combine=coalesce,
    )


@dataclass(frozen=True)
class Ordering:
    """An ascending, nulls-first sort order per key, with slice boundaries for hot keys.

    Results are exact for any DataFrame with the key and order columns, so an ordering can be
    sampled from a plain scan and reused on DataFrames derived from it.
    Rows with equal sort keys must agree on any values that other rows read from them.
    """

    key: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    # Whether rows with equal sort keys fill an entire slice; no boundary can split them.
    has_heavy_ties: bool = False
    tie_breakers: Sequence[str] = ()

    @classmethod
    def sampled_from(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        min_slice_rows: int | None = None,
    ) -> Ordering:
        """Sample ``rows`` to find hot keys and their boundaries, at most one per slice."""
        sort_keys = rows.select(*key, struct(*order).alias("_position"))
        sample = sample_for_slicing(sort_keys, min_slice_rows)
        if sample is None:
            return cls(key, order)
        row_num = F.row_number().over(Window.partitionBy(*key).orderBy("_position"))
        boundaries = materialize(
            sample.withColumn("_place", row_num)
            .filter(col("_place") % SAMPLED_ROWS_PER_SLICE == 0)
            .groupBy(*key)
            .agg(
                sort_array(collect_set("_position")).alias("_cuts"),
                count("*").alias("_n"),
            )
        )
        max_boundaries, has_heavy_ties = boundaries.agg(
            F.max("_n"), F.max(size("_cuts") < col("_n"))
        ).first()
        if not max_boundaries:
            return cls(key, order)
        return cls(
            key, order, boundaries.select(*key, "_cuts"), max_boundaries, has_heavy_ties
        )

    def then_by(self, *columns: str) -> Ordering:
        """Return a copy with ``columns`` as tie-breakers and the same slice boundaries."""
        return replace(self, tie_breakers=columns)

    def prepared(self, rows: DataFrame) -> DataFrame:
        """Materialize an expensive input if ``annotate`` will read it twice."""
        return rows if self.cuts is None else materialize(rows)

    def annotate(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add one column per keyword argument to ``rows``."""
        order = [*self.order, *self.tie_breakers]
        if self.cuts is None:
            window = Window.partitionBy(*self.key).orderBy(*order)
            return rows.withColumns(
                {name: agg.within(window) for name, agg in columns.items()}
            )

        slice_key = [*self.key, "_slice"]
        sort_key = struct(*order)
        summary_window = Window.partitionBy(*self.key).orderBy("_slice")
        carries = (
            self._sliced(rows, "inner")
            .groupBy(*slice_key)
            .agg(*(agg.summary(sort_key).alias(name) for name, agg in columns.items()))
            .select(
                *slice_key,
                *(
                    agg.carry(col(name), summary_window).alias(f"_carry_{name}")
                    for name, agg in columns.items()
                ),
            )
        )
        window = Window.partitionBy(*slice_key).orderBy(*order)
        partial = self._sliced(rows, "left").withColumns(
            {name: agg.within(window) for name, agg in columns.items()}
        )
        # Safe to broadcast: one row per hot-key slice, bounded by the shuffle partition count.
        return join_on_key(
            partial, broadcast(carries), slice_key, "left", null_safe=True
        ).select(
            *rows.columns,
            *(
                agg.combine(col(name), col(f"_carry_{name}")).alias(name)
                for name, agg in columns.items()
            ),
        )

    def _sliced(self, rows: DataFrame, how: str) -> DataFrame:
        """Add ``_slice``, the number of the key's boundaries that sort before the row."""
        sliced = join_on_key(rows, broadcast(self.cuts), self.key, how, null_safe=True)
        sliced = sliced.withColumn("_slice", lit(0))
        # Unroll the binary search so it stays within whole-stage codegen.
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = f"_slice + {2**bit}"
            is_past_boundary = f"get(_cuts, {candidate} - 1) < struct({quote_column_names(self.order)})"
            sliced = sliced.withColumn(
                "_slice", expr(f"if({is_past_boundary}, {candidate}, _slice)")
            )
        return sliced.drop("_cuts")


def build_ordering(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, Ordering]:
    """Return the rows and an ordering that can slice them even when sort keys are tied.

    If tied rows would fill a slice, a unique ``_serial`` tie-breaker is added and materialized.
    """
    ordering = Ordering.sampled_from(rows, key, order)
    if not ordering.has_heavy_ties:
        return rows, ordering
    rows = materialize(rows.withColumn("_serial", monotonically_increasing_id()))
    return rows, Ordering.sampled_from(rows, key, [*order, "_serial"])


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, sorted by ascending ``order`` with nulls first.

    ``rows`` is evaluated up to four times, so materialize it first if it is expensive to compute.
    """
    rows, ordering = build_ordering(rows, key, order)
    return ordering.annotate(rows, **columns).drop("_serial")


def with_preceding_values(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    column: str,
    lookback: int,
) -> DataFrame:
    """Add ``preceding``, the non-null ``column`` values of the key's previous ``lookback`` rows.

    Each key's rows are numbered and split into blocks. Each block also includes the last rows of
    the previous block, so blocks can be processed by separate tasks.
    """
    if lookback < 1:
        raise ValueError(f"at least one row has to precede, not {lookback}")
    block_size = 64 * lookback
    block_ids = expr(
        f"explode(sequence(_no div {block_size}, (_no + {lookback}) div {block_size}))"
    )
    window = (
        Window.partitionBy(*key, "_block").orderBy("_no").rowsBetween(-lookback, -1)
    )
    return (
        with_running_aggregates(rows, key, order, _no=row_number())
        .withColumn("_block", block_ids)
        .withColumn("preceding", collect_list(column).over(window))
        .filter(f"_block = _no div {block_size}")
        .drop("_no", "_block")
    )
