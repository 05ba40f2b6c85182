"""Declarative data tests, with helpers to count failures and identify failing rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from martworks.functions.text import concat_matching_names, sql_literal
from martworks.operators.combine import aggregate_to_rows, all_of, union_all
from martworks.operators.skew import skew_join
from martworks.scratch import materialize

SEVERITIES = ("ERROR", "WARN")


@dataclass(frozen=True)
class Check:
    """A data test on one column. Only failures with severity ``ERROR`` fail the model."""

    kind: str
    column: str
    # SQL predicate matching failing rows; None for uniqueness, which is not a row-level test.
    violation: str | None
    severity: str = "ERROR"

    def __post_init__(self):
        if self.severity not in SEVERITIES:
            raise ValueError(
                f"severity must be one of {SEVERITIES}, not {self.severity!r}"
            )

    @property
    def label(self) -> str:
        """The test name within a table, such as ``unique_sale_id``."""
        return f"{self.kind}_{self.column}"

    def name(self, model: str) -> str:
        """Return the project-wide test name, such as ``unique_stg_sales_sale_id``."""
        return f"{self.kind}_{model}_{self.column}"

    def sql(self, table: str) -> str:
        """Build a debugging query that returns one row per failure."""
        if self.violation:
            return f"SELECT * FROM {table} WHERE {self.violation}"
        return (
            f"SELECT `{self.column}`, count(*) AS n_records FROM {table} "
            f"WHERE `{self.column}` IS NOT NULL GROUP BY 1 HAVING count(*) > 1"
        )


def not_null(column: str, severity: str = "ERROR") -> Check:
    """Build a test that reports one failure per row where ``column`` is null."""
    return Check("not_null", column, f"`{column}` IS NULL", severity)


def unique(column: str, severity: str = "ERROR") -> Check:
    """Build a test that reports one failure per duplicated non-null value."""
    return Check("unique", column, None, severity)


def accepted_values(
    column: str, values: Sequence[str], severity: str = "ERROR"
) -> Check:
    """Build a test that fails each row whose non-null value has no exact match in ``values``."""
    predicate = (
        f"NOT IN ({', '.join(map(sql_literal, values))})" if values else "IS NOT NULL"
    )
    return Check("accepted_values", column, f"`{column}` {predicate}", severity)


def satisfies(column: str, condition: str, severity: str = "ERROR") -> Check:
    """Build a test that fails each row where the SQL ``condition`` is false; null passes."""
    return Check("satisfies", column, f"NOT ({condition})", severity)


def violates_check(check: Check) -> Column:
    """Return a non-null boolean column that is true for rows failing a row-level test."""
    return coalesce(expr(check.violation), lit(False))


def count_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row with ``row_count`` and a failure count column per test label.

    Row-level tests share the aggregation of the first uniqueness test, so a table with one key
    is scanned once and only partial counts are shuffled.
    """
    labels = [check.label for check in checks]
    if len(set(labels)) < len(labels):
        raise ValueError(f"two tests share a name: {labels}")
    counters = {"row_count": "count(*)"}
    counters |= {
        check.label: f"count_if({check.violation})"
        for check in checks
        if check.violation
    }
    count_exprs = [expr(f"{counter} AS `{name}`") for name, counter in counters.items()]
    unique_checks = [check for check in checks if not check.violation]
    if not unique_checks:
        return df.agg(*count_exprs)

    def count_by_value(check: Check) -> DataFrame:
        is_duplicate = expr(
            f"int(`{check.column}` IS NOT NULL AND count(*) > 1) AS `{check.label}`"
        )
        return df.groupBy(check.column).agg(
            is_duplicate, *(count_exprs if check is unique_checks[0] else ())
        )

    counts = union_all(map(count_by_value, unique_checks))
    return counts.selectExpr(
        *(f"zeroifnull(sum(`{c}`)) AS `{c}`" for c in ["row_count", *labels])
    )


def build_check_report(df: DataFrame, model: str, checks: Sequence[Check]) -> DataFrame:
    """Return one row per test with ``check_name``, ``failures``, ``passed`` and ``severity``."""
    results = (
        {
            "check_name": sql_literal(check.name(model)),
            "failures": f"sum(`{check.label}`)",
            "passed": f"sum(`{check.label}`) = 0",
            "severity": sql_literal(check.severity),
        }
        for check in checks
    )
    return aggregate_to_rows(count_failures(df, checks), results)


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of ``column``, with their counts in ``n_records``."""
    counts = df.filter(col(column).isNotNull()).groupBy(column).count()
    return counts.filter(col("count") > 1).withColumnRenamed("count", "n_records")


def count_key_violations(
    df: DataFrame,
    key: Sequence[str],
    per: Sequence[str] = (),
    null_is_key: bool = False,
) -> DataFrame:
    """Count null-key rows (``null_keys``) and duplicate keys (``repeated_keys``) by ``per``."""
    required = () if null_is_key else key
    has_key = all_of(col(column).isNotNull() for column in required)
    count = col("_rows")
    return (
        df.groupBy(*per, *key)
        .agg(F.count("*").alias("_rows"))
        .groupBy(*per)
        .agg(
            coalesce(F.sum(when(~has_key, count)), lit(0)).alias("null_keys"),
            count_if(has_key & (count > 1)).alias("repeated_keys"),
        )
    )


def require_sound_keys(
    df: DataFrame, key: Sequence[str], null_is_key: bool = False
) -> None:
    """Raise on null or duplicate keys, which would make a merge ambiguous."""
    ((null_keys, duplicate_keys),) = count_key_violations(
        df, key, null_is_key=null_is_key
    ).collect()
    if null_keys or duplicate_keys:
        raise ValueError(
            f"cannot merge on {', '.join(key)}: {null_keys} null and {duplicate_keys} repeated keys"
        )


def with_failed_tests(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add ``failed_tests`` with the labels of the tests each row fails, or null if all pass.

    Every row with a duplicated value fails the uniqueness test. Duplicate values are materialized
    first so their size is known and a small set can be broadcast without shuffling the table.
    """
    flagged, conditions = df, {}
    for check in checks:
        if check.violation:
            conditions[check.label] = violates_check(check)
            continue
        flag = f"_repeated_{check.column}"
        duplicates = find_duplicate_values(df, check.column).select(
            check.column, lit(True).alias(flag)
        )
        flagged = skew_join(flagged, materialize(duplicates), [check.column])
        conditions[check.label] = col(flag)
    return flagged.select(
        *df.columns, concat_matching_names(conditions).alias("failed_tests")
    )
