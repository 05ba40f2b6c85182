"""Small source datasets with nulls, ties, duplicates and hot keys.

All names, addresses and result files are synthetic, and some are intentionally malformed.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from martworks.sources.raw import SCHEMAS, source_path

TIMES = (
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 6, 30, 23, 59, 59, 999_499),
    datetime(2025, 12, 31, 23, 59, 59, 999_500),
    datetime(2026, 1, 2),
    datetime(2026, 1, 3, 0, 0, 0, 1),
    datetime(2026, 2, 11, 17, 59, 59, 1),
    datetime(2031, 1, 1),
)
ARRIVAL_TIMES = (
    datetime(2025, 3, 9, 2, 45),
    datetime(2026, 1, 3),
    datetime(2026, 1, 3, 0, 59, 59),
)
AMOUNTS = (None, 0.0, -12.5, 0.1, 0.1, 19.99, 250.0, 1 / 3, 98_765_432.1)
STATUSES = (
    None,
    "pending",
    "completed",
    "completed",
    "cancelled",
    "Cancelled",
    "done ",
    "",
)
CURRENCIES = (None, "USD", "USD", "VND", "usd")
REGIONS = (None, "NA", "APAC", "apac", " EMEA", "")
NAMES = (
    None,
    "",
    "  ",
    "NULL",
    ' Lee, "Sam" ',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    '""',
    "#hash",
    "Nguy\u1ec5n",
    "Nguye\u0302\u0303n",
    "\uffee",
    "\U0001f600",
    "long " * 2000,
)
EMAILS = (
    None,
    "",
    "no-at-sign",
    "unknown@none.invalid",
    "É@example.com",
    "é@example.com",
)
# Batch numbers need not start at 1 or be contiguous. The second and fourth batches have valid keys.
BATCHES = (0, 2, 3, 5, 8)
VALID_BATCHES = (2, 5)


def write_sources(
    directory: Path, rows_by_source: Mapping[str, Sequence[tuple]]
) -> str:
    """Write every source to ``directory``; those missing from ``rows_by_source`` are empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_source.get(name, ())
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, source_path(str(directory), name))
    return str(directory)


def generate_edge_case_sources(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def generate_with_duplicates(
        make_row: Callable[[random.Random], tuple], count: int
    ) -> list[tuple]:
        rows = [make_row(rng) for _ in range(count)]
        return rows + rng.sample(rows, count // 10) + rows[:1] * (count // 4)

    return {
        "raw_orders": generate_with_duplicates(_random_order, 400),
        "raw_customers": generate_with_duplicates(_random_customer, 160),
        "raw_sales": generate_with_duplicates(_random_sale, 400),
        "raw_order_updates": _random_feed(rng, _random_order),
        "raw_customer_updates": _random_feed(rng, _random_customer),
        "run_results": [_random_run(rng, run_id) for run_id in range(300)],
        "raw_order_changelog": _random_feed(rng, _random_changelog_order),
    }


def _random_id(chance: random.Random, prefix: str, cardinality: int) -> str | None:
    """Return a random ID: the hot key with probability 1/4, null or malformed with 1/8."""
    (kind,) = chance.choices(("plain", "hot", "odd"), (5, 2, 1))
    if kind == "odd":
        return chance.choice((None, None, "", f"{prefix}1 ", f"{prefix.lower()}1"))
    return f"{prefix}{chance.randrange(cardinality) if kind == 'plain' else 1}"


def _random_date(chance: random.Random) -> date | None:
    return (
        date(2025, 6, 1) + timedelta(chance.randrange(70))
        if chance.random() < 0.9
        else None
    )


def _random_order(chance: random.Random) -> tuple:
    order_date = _random_date(chance) if chance.random() < 0.97 else date(1970, 1, 1)
    values = map(chance.choice, (STATUSES, AMOUNTS, CURRENCIES, TIMES))
    return (
        _random_id(chance, "O", 300),
        _random_id(chance, "C", 150),
        order_date,
        *values,
    )


def _random_changelog_order(chance: random.Random) -> tuple:
    return (*_random_order(chance), chance.choice((True, True, False, False, None)))


def _random_customer(chance: random.Random) -> tuple:
    valid_email = f"user{chance.randrange(400)}@example.com"
    email = chance.choice(
        (valid_email, f" {valid_email.upper()} ", chance.choice(EMAILS))
    )
    values = map(chance.choice, (REGIONS, TIMES, TIMES))
    return (_random_id(chance, "C", 200), chance.choice(NAMES), email, *values)


def _random_sale(chance: random.Random) -> tuple:
    ids = (
        _random_id(chance, "S", 900),
        _random_id(chance, "P", 30),
        _random_id(chance, "C", 250),
    )
    measures = (
        (None, 3, 3, 0, -3, 2**31 - 1),
        (None, 1.1, 1.1),
        (None, 3.3, 3.31, -3.3, 0.0),
    )
    return (
        *ids,
        _random_date(chance),
        *map(chance.choice, (*measures, REGIONS, TIMES)),
    )


def _random_feed(
    chance: random.Random, make_row: Callable[[random.Random], tuple]
) -> list[tuple]:
    rows = []
    for batch_no in BATCHES:
        records = [make_row(chance) for _ in range(60)]
        if batch_no in VALID_BATCHES:
            records = list({r[0]: r for r in records if None not in r[:2]}.values())
        # Change IDs increase within a batch but are not monotonic across batches.
        first_id = 1000 * (batch_no * 4 % 9)
        changes = [
            (first_id + offset, batch_no, chance.choice(ARRIVAL_TIMES), *record)
            for offset, record in enumerate(records)
        ]
        rows += (
            changes
            if batch_no in VALID_BATCHES
            else changes + changes[:5] + changes[:1] * 70
        )
    chance.shuffle(rows)
    return rows


def _random_run(chance: random.Random, run_id: int) -> tuple:
    valid_json = json.dumps(
        {
            "metadata": {},
            "results": [_random_log_entry(chance) for _ in range(chance.randrange(6))],
        },
        ensure_ascii=chance.random() < 0.5,
    )
    edge_cases = (None, "", "null", "[]", "{}", '{"results": null}')
    edge_cases += (valid_json[:-2], f"{valid_json} x", f"[{valid_json}]")
    return (
        run_id,
        chance.choice(("orders", "orders", "sales")),
        chance.choice(("build", "run", "test")),
        datetime(2025, 1, 1, chance.randrange(24)),
        chance.random() < 0.5,
        chance.choice((None, None, "", "boom %s")),
        valid_json if chance.random() < 0.8 else chance.choice(edge_cases),
    )


def _random_log_entry(chance: random.Random) -> dict:
    ids = (
        "test.p.a",
        "test.p.a.1f",
        "test.p.b.2.3",
        "test.p.",
        "test.p",
        "model.p.m",
        "Test.p.a",
    )
    choices = {
        "unique_id": ids,
        "status": (
            "pass",
            "pass",
            "fail",
            "warn",
            "error",
            "skipped",
            "success",
            "PASS",
            None,
        ),
        "message": (None, "", 'said "no"\n', "lỗi \U0001f600"),
        "severity": (None, "WARN"),
        "compiled_code": (None, "", "select 1"),
        "execution_time": (0, 1.5),
    }
    return {
        name: chance.choice(choices[name]) for name in choices if chance.random() < 0.9
    }
