"""Quarantine rows that fail a table's data quality checks."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martworks.operators.checks import Check, with_failed_tests
from martworks.tables.table import Table
from martworks.tables.versions import Draft


def write_valid_and_quarantine_drafts(
    table: Table, df: DataFrame, checks: Sequence[Check]
) -> tuple[Draft, Draft]:
    """Write one draft of valid rows and one of failing rows, the latter with ``failed_tests``.

    Both come from a single partitioned write, so each row is checked once and ends up in
    exactly one draft.
    """
    has_failed = col("failed_tests").isNotNull().cast("int")
    flagged_df = with_failed_tests(df, checks).withColumn("_has_failed", has_failed)
    valid_draft, quarantine_draft = table.write_drafts(
        flagged_df, "_has_failed", [0, 1]
    )
    return (
        dataclasses.replace(valid_draft, schema=valid_draft.schema[:-1]),
        quarantine_draft,
    )
