"""Results of model runs and their data quality checks."""

from __future__ import annotations

import logging
import secrets
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from martworks.operators.checks import Check, count_failures
from martworks.operators.combine import create_literal_df

log = logging.getLogger(__name__)

# The ``ModelResult`` attributes available as summary columns, with their Spark SQL types.
SUMMARY_TYPES = {
    "model_name": "string",
    "command": "string",
    "status": "string",
    "succeeded": "boolean",
    "row_count": "bigint",
    "quarantined_rows": "bigint",
    "test_count": "int",
    "tests_passed": "int",
    "error_detail": "string",
}


@dataclass(frozen=True)
class CheckResult:
    """The result of one check, with a SQL query that returns its failures."""

    name: str
    failures: int
    severity: str
    sql: str

    @property
    def passed(self) -> bool:
        return self.failures == 0

    @property
    def status(self) -> str:
        if self.passed:
            return "pass"
        return "fail" if self.severity == "ERROR" else "warn"


@dataclass(frozen=True)
class ModelResult:
    """The result of one command on one model. Counts that were not computed are None."""

    model_name: str
    command: str
    row_count: int | None = None
    checks: Sequence[CheckResult] | None = None
    quarantined_rows: int = 0
    # Whether a new version was published, and which run attempt published the live version.
    published: bool = False
    attempt: int | None = None
    skipped: bool = False
    error: Exception | None = None
    # The ``run_id`` of this result in the run log.
    log_id: int = field(default_factory=lambda: secrets.randbits(63), compare=False)

    @property
    def status(self) -> str:
        """One of ``success``, ``failed`` (a check failed), ``error`` (an exception) or ``skipped``."""
        if self.skipped:
            return "skipped"
        if self.error:
            return "error"
        return "failed" if self.error_detail else "success"

    @property
    def succeeded(self) -> bool:
        return self.status == "success"

    @property
    def test_count(self) -> int | None:
        return None if self.checks is None else len(self.checks)

    @property
    def tests_passed(self) -> int | None:
        return (
            None if self.checks is None else sum(check.passed for check in self.checks)
        )

    @property
    def exception_text(self) -> str | None:
        return f"{type(self.error).__name__}: {self.error}" if self.error else None

    @property
    def error_detail(self) -> str | None:
        """The exception, or each failed check with its failure count; None if nothing failed."""
        if self.error:
            return f"exception: {self.exception_text}"
        failed_checks = sorted(
            (c.name, c.failures) for c in self.checks or () if c.status == "fail"
        )
        return (
            "; ".join(f"{name}: {failures}" for name, failures in failed_checks) or None
        )

    def report(self) -> None:
        """Log each check's result, then the model's overall status."""
        for check in self.checks or ():
            level = logging.INFO if check.passed else logging.WARNING
            log.log(
                level, "%s: %s (%d failures)", check.name, check.status, check.failures
            )
        level = logging.INFO if self.succeeded else logging.WARNING
        detail = f" ({self.error_detail})" if self.error_detail else ""
        log.log(
            level, "%s %s: %s%s", self.command, self.model_name, self.status, detail
        )


def run_tests(
    df: DataFrame, table_name: str, checks: Sequence[Check], command: str = "test"
) -> ModelResult:
    """Run all ``checks`` on the committed or draft rows of ``database.table``."""
    model_name = table_name.rpartition(".")[2]
    (counts,) = count_failures(df, checks).collect()
    check_results = [
        CheckResult(c.name(model_name), counts[c.label], c.severity, c.sql(table_name))
        for c in checks
    ]
    return ModelResult(model_name, command, counts.row_count, check_results)


def summarize(
    spark: SparkSession, results: Iterable[ModelResult], *columns: str
) -> DataFrame:
    """Return one row per result, with the selected ``columns`` from ``SUMMARY_TYPES``."""
    rows = ([getattr(result, column) for column in columns] for result in results)
    return create_literal_df(
        spark, rows, ", ".join(f"{c} {SUMMARY_TYPES[c]}" for c in columns)
    )


class RunFailed(RuntimeError):
    """Raised when a model did not succeed. ``results`` holds the result of every model in the run."""

    def __init__(self, results: Sequence[ModelResult]):
        self.results = results
        super().__init__(
            " | ".join(
                f"{result.command} failed for model {result.model_name}: {result.error_detail}"
                for result in results
                if result.error_detail
            )
        )


def raise_on_failure(results: Iterable[ModelResult]) -> None:
    """Raise ``RunFailed`` with the details of every failure, unless all models succeeded."""
    results = list(results)
    if not all(result.succeeded for result in results):
        raise RunFailed(results) from next((r.error for r in results if r.error), None)


def raise_on_error(results: Iterable[ModelResult]) -> None:
    """Raise ``RunFailed`` if a model could not be built. Failed checks alone do not raise."""
    results = list(results)
    if any(result.error for result in results):
        raise_on_failure(results)
