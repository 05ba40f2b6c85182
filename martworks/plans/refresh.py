"""Incrementally refresh marts from a merged table, shuffling and rewriting only affected rows.

Each mart records the source table version it reflects. A refresh applies all changes since that
version, so the next run catches up after a missed or interrupted one. If the source table was
rebuilt in the meantime, the mart is rebuilt too.

Within a series of merges, a mart's drafts for several batches are written in a single pass, so
lookup data is read only once. Each draft is committed by the refresh that follows its batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit

from martworks.models.customers import DETAIL_COLUMNS
from martworks.models.marts import (
    ENRICHED_COLUMNS,
    customer_orders,
    with_customer_details,
)
from martworks.operators.combine import join_on_key, union_all
from martworks.operators.pruning import prefilter_by_keys
from martworks.scratch import materialize, materialize_if_large
from martworks.session import fits_broadcast, partitions_for
from martworks.tables.changes import (
    STEP_COLUMN,
    in_steps,
    read_merged_rows,
    read_before_and_after_rows,
    was_rebuilt,
    list_written_parts,
)
from martworks.tables.compaction import compact_if_due
from martworks.tables.table import Table
from martworks.tables.versions import Draft, Layout, Part, Version

Prepared = TypeVar("Prepared")

KEY = ("customer_id",)
TOTALS_LAYOUT = Layout(KEY, null_is_key=True, deleted_when="order_count = 0")
# Including order_id in the key spreads a hot customer's rows across all read tasks, avoiding skew.
ENRICHED_LAYOUT = Layout((*KEY, "order_id"), unique=False, null_is_key=True)
ENRICHED_BY_ORDER_LAYOUT = Layout(
    ("order_id",), unique=False, deleted_when="is_deleted"
)

# Sum amounts as integer ten-thousandths so they can be retracted without rounding error.
AMOUNT_SCALE_FACTOR = 10_000
MAX_EXACT_AMOUNT = 10**11
LEDGER_COLUMNS = (
    "order_count",
    "amount_count",
    "amount_units",
    "inexact_count",
    "inexact_amount",
)

# Parquet's default per-column buffer limits for each open file.
PARQUET_BUFFER_OPTIONS = {
    "parquet.page.size": 1024 * 1024,
    "parquet.dictionary.page.size": 1024 * 1024,
    "parquet.page.row.count.limit": 20_000,
}


def refresh_order_totals(mart: Table, orders: Table) -> None:
    """Update customer totals by retracting changed orders' old rows and adding their new rows.

    Amounts with no exact fixed-point representation, such as NaN, cannot be retracted exactly.
    If an affected customer has any, the sum of that customer's inexact amounts is recomputed.
    """
    is_inexact = col("inexact_count") > 0

    def prepare(
        previous: Version, current: Version, upcoming: list[Part]
    ) -> list[tuple[Draft, bool]]:
        old_df, new_df = map(
            in_steps, read_before_and_after_rows(orders, previous, current, upcoming)
        )
        entries = _build_ledger_entries(new_df, 1, per=[STEP_COLUMN]).union(
            _build_ledger_entries(old_df, -1, per=[STEP_COLUMN])
        )
        deltas = materialize(_sum_ledger_entries(entries, per=[STEP_COLUMN]))
        totals = _with_totals(
            _compute_running_balances(mart.look_up(deltas), deltas), per=[STEP_COLUMN]
        )
        drafts = _write_step_drafts(mart, totals, upcoming)
        draft_df = mart.scan_numbered(
            mart.live(), [draft.part for draft in drafts], STEP_COLUMN
        )
        (inexact_steps,) = (
            draft_df.filter(is_inexact).agg(collect_set(STEP_COLUMN)).first()
        )
        return [(draft, step in inexact_steps) for step, draft in enumerate(drafts)]

    def finish(prepared: tuple[Draft, bool], current: Version) -> Draft:
        draft, has_inexact = prepared
        if not has_inexact:
            return draft
        draft_df = mart.read_draft(draft)
        inexact_df = _build_ledger_entries(orders.read(current), 1).filter(is_inexact)
        inexact_df = prefilter_by_keys(inexact_df, draft_df.filter(is_inexact), KEY)
        recomputed_df = inexact_df.groupBy(*KEY).agg(
            F.sum("inexact_amount").alias("inexact_amount")
        )
        corrected_df = join_on_key(
            draft_df.drop("inexact_amount"), recomputed_df, KEY, "left", null_safe=True
        )
        return mart.write_draft(_with_totals(corrected_df))

    def build_full(df: DataFrame) -> DataFrame:
        return _with_totals(_sum_ledger_entries(_build_ledger_entries(df, 1)))

    _refresh(mart, orders, build_full, prepare, finish=finish)


def refresh_enriched_orders(
    mart: Table, customers: Table, orders: DataFrame, orders_id: str
) -> None:
    """Re-enrich the orders of customers whose name, email or region has changed.

    ``orders_id`` identifies the content of ``orders``. When it changes, the mart is rebuilt.
    """

    def prepare(
        previous: Version, current: Version, upcoming: list[Part]
    ) -> list[Draft]:
        old_df, new_df = map(
            in_steps, read_before_and_after_rows(customers, previous, current, upcoming)
        )
        new_df = new_df.select(STEP_COLUMN, *KEY, *DETAIL_COLUMNS)
        changed_customers = materialize_if_large(
            join_on_key(new_df, old_df, new_df.columns, "anti", null_safe=True)
        )
        candidate_orders = orders
        if not fits_broadcast(changed_customers):
            # Materialize so the join only samples (for hot keys) and shuffles the filtered orders.
            candidate_orders = materialize(
                prefilter_by_keys(orders, changed_customers, KEY)
            )
        enriched_df = with_customer_details(
            candidate_orders, changed_customers, "inner", further=[STEP_COLUMN]
        )
        return _write_step_drafts(
            mart, enriched_df.select(STEP_COLUMN, *ENRICHED_COLUMNS), upcoming
        )

    _refresh(
        mart, customers, lambda df: customer_orders(orders, df), prepare, orders_id
    )


def refresh_changed_orders(
    mart: Table, orders: Table, customers: DataFrame, customers_id: str
) -> None:
    """Enrich inserted and updated orders, and remove deleted orders from the mart.

    ``customers_id`` identifies the content of ``customers``. When it changes, the mart is rebuilt.
    """

    def enriched(
        orders_df: DataFrame, customers_df: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        return customer_orders(orders_df, customers_df, keep).withColumn(
            "is_deleted", lit(False)
        )

    def prepare(
        previous: Version, current: Version, upcoming: list[Part]
    ) -> list[Draft]:
        changes = in_steps(read_merged_rows(orders, previous.number, current, upcoming))
        is_live = expr(current.layout.is_live)
        upserts = changes.filter(is_live)
        customers_df = customers.select(*KEY, *DETAIL_COLUMNS)
        if not fits_broadcast(customers_df):
            customers_df = materialize(prefilter_by_keys(customers_df, upserts, KEY))
        # Deleting an order that was never stored is harmless, so skip looking up the old rows.
        deletes = changes.filter(~is_live).selectExpr(
            "order_id", "true AS is_deleted", STEP_COLUMN
        )
        return _write_step_drafts(
            mart,
            union_all([enriched(upserts, customers_df, keep=[STEP_COLUMN]), deletes]),
            upcoming,
        )

    _refresh(mart, orders, lambda df: enriched(df, customers), prepare, customers_id)


def _refresh(
    mart: Table,
    table: Table,
    build_full: Callable[[DataFrame], DataFrame],
    prepare: Callable[[Version, Version, list[Part]], list[Prepared]],
    other_inputs: str = "",
    finish: Callable[[Prepared, Version], Draft] = lambda draft, current: draft,
) -> None:
    """Fully rebuild ``mart`` from ``table``, or merge the changes since the last refresh.

    Once a batch is merged, ``finish`` converts its prepared result into the draft to commit.
    """
    mart_version = mart.current()
    current = table.live()
    metadata = {"source_version": current.number, "other_inputs": other_inputs}
    if (
        mart_version is None
        or mart_version.notes.get("other_inputs") != other_inputs
        or was_rebuilt(table, mart_version.notes["source_version"], current)
    ):
        mart.replace(build_full(table.read(current)), metadata)
    elif mart_version.notes["source_version"] < current.number:
        previous = table.version(mart_version.notes["source_version"])
        prepared = _prepare_next_refresh(mart, table, previous, current, prepare)
        mart.merge(finish(prepared, current), notes=metadata)
        compact_if_due(mart)


def _prepare_next_refresh(
    mart: Table,
    table: Table,
    previous: Version,
    current: Version,
    prepare: Callable[[Version, Version, list[Part]], list[Prepared]],
) -> Prepared:
    """Return the prepared result that advances ``mart`` between two versions of ``table``.

    ``prepare`` returns this result, followed by one per upcoming part. Those are cached and reused
    only if the mart is unchanged since its last refresh and only the expected part was written.
    """
    mart_id = (mart.root, mart.note("other_inputs"))
    written_parts = list_written_parts(table, previous.number, current)
    pending = table.prepared.pop((mart_id, previous.number), [])
    expected_part, result = pending.pop(0) if pending else (None, None)
    if written_parts != [expected_part]:
        upcoming = (
            table.expected_after(written_parts[0]) if len(written_parts) == 1 else []
        )
        result, *upcoming_results = prepare(previous, current, upcoming)
        pending = list(zip(upcoming, upcoming_results))
    if pending:
        table.prepared[mart_id, current.number] = pending
    return result


def _write_step_drafts(
    mart: Table, df: DataFrame, upcoming: Sequence[Part]
) -> list[Draft]:
    """Write one draft per step, splitting the buffer limits since a task has all files open."""
    num_steps = 1 + len(upcoming)
    buffer_options = (
        {name: limit // num_steps for name, limit in PARQUET_BUFFER_OPTIONS.items()}
        if upcoming
        else {}
    )
    return mart.write_drafts(df, STEP_COLUMN, range(num_steps), **buffer_options)


def _build_ledger_entries(
    orders: DataFrame, sign: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return one customer ledger entry per order. A ``sign`` of 1 adds it and -1 retracts it."""
    units = f"rint(amount * {AMOUNT_SCALE_FACTOR})"
    is_exact = f"(abs(amount) < {MAX_EXACT_AMOUNT} AND {units} / {AMOUNT_SCALE_FACTOR} = amount)"
    return orders.selectExpr(
        *per,
        *KEY,
        f"{sign}L AS order_count",
        f"if(amount IS NULL, 0, {sign}L) AS amount_count",
        f"CAST(if({is_exact}, {sign} * bigint({units}), 0) AS decimal(38, 0)) AS amount_units",
        f"if(NOT {is_exact}, {sign}L, 0) AS inexact_count",
        f"if(NOT {is_exact}, {sign} * amount, 0) AS inexact_amount",
    )


def _sum_ledger_entries(entries: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum ledger entries by customer and any extra grouping columns in ``per``."""
    sums = [expr(f"sum({column}) AS {column}") for column in LEDGER_COLUMNS]
    return entries.groupBy(*per, *KEY).agg(*sums)


def _compute_running_balances(
    opening_balances: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Apply ``deltas`` to ``opening_balances``, returning the customer's balance after each."""
    balances = opening_balances.select(
        lit(-1).alias(STEP_COLUMN), *KEY, *LEDGER_COLUMNS
    ).unionByName(deltas)
    if num_partitions := partitions_for(balances):
        balances = balances.repartition(num_partitions, *KEY)
    window = Window.partitionBy(*KEY).orderBy(STEP_COLUMN)
    running_balances = balances.withColumns(
        {column: F.sum(column).over(window) for column in LEDGER_COLUMNS}
    )
    return running_balances.filter(col(STEP_COLUMN) >= 0)


def _with_totals(balances: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    inexact_expr = "if(inexact_count > 0, inexact_amount, 0)"
    total_expr = f"if(amount_count > 0, double(amount_units) / {AMOUNT_SCALE_FACTOR} + {inexact_expr}, NULL)"
    return balances.selectExpr(
        *per,
        *KEY,
        *LEDGER_COLUMNS[:-1],
        f"{inexact_expr} AS inexact_amount",
        f"{total_expr} AS total_amount",
        f"try_divide({total_expr}, amount_count) AS avg_amount",
    )
