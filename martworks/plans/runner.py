"""Materialize and test models."""

from __future__ import annotations

import dataclasses
import functools
import logging
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martworks.functions.time import get_load_timestamp
from martworks.plans import run_log, settings
from martworks.plans.project import PROJECT, Model, Project
from martworks.plans.quarantine import write_valid_and_quarantine_drafts
from martworks.plans.results import ModelResult, raise_on_error, run_tests
from martworks.session import map_in_parallel, local_time, using
from martworks.sources.raw import read_source
from martworks.tables.compaction import compact_if_due
from martworks.tables.table import Table
from martworks.tables.versions import Draft, Layout
from martworks.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

# "run" materializes a model, "test" tests the existing table, and "build" does both.
COMMANDS = ("run", "test", "build")


def new_run_id() -> str:
    return uuid.uuid4().hex


@dataclass(frozen=True)
class Run:
    """A single run of a project's models.

    Each published table records its run ID in the same commit as its data. To resume an
    interrupted run, create a new one with the same ``run_id``; completed models are reused.
    """

    warehouse: Warehouse
    # Resolves a source name to a DataFrame. Defaults to the warehouse's raw tables.
    sources: Callable[[str], DataFrame] | None = None
    project: Project = PROJECT
    run_id: str = field(default_factory=new_run_id)
    attempt: int = 1
    # Timestamp for the audit columns. Defaults to each model's write time.
    loaded_at: datetime | None = None
    # Whether a build tests the new version first and keeps the old one live if it fails.
    publish_only_if_passed: bool = False
    # Whether models that read only sources quarantine rows that fail error-level checks.
    quarantine: bool = False
    # Whether incremental models are rebuilt in full as well.
    full_refresh: bool = False
    # Run-level settings. These override project settings, but not model settings.
    variables: settings.Settings = field(default_factory=dict)

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        warehouse: Warehouse | None = None,
        **options,
    ) -> Run:
        """Create a run on the sources in ``data_dir``, using a new scratch warehouse by default."""
        sources = functools.partial(read_source, spark, data_dir)
        return cls(warehouse or Warehouse.scratch(spark), sources, **options)

    def settings_of(self, name: str) -> settings.Settings:
        return {
            **self.project.settings,
            **self.variables,
            **self.project.model(name).settings,
        }

    def table(self, name: str) -> Table:
        model = self.project.model(name)
        file_format = settings.file_format(self.settings_of(name))
        layout = Layout(key=model.merge_key, file_format=file_format)
        return self.warehouse.table(model.table_name, layout)

    def quarantine_table(self, name: str) -> Table:
        layout = Layout(file_format=settings.file_format(self.settings_of(name)))
        return self.warehouse.table(
            f"{self.project.model(name).table_name}_quarantine", layout
        )

    def stored_rows(self, name: str) -> DataFrame:
        """Read a model's published table without the audit columns."""
        return self.table(name).read().drop(*self.project.model(name).audit_columns)

    def select(self, name: str) -> DataFrame:
        """Build a model's DataFrame from its stored inputs and add the audit columns."""
        model = self.project.model(name)
        df = model.select(*map(self._input, model.inputs))
        return df.withColumns(
            dict.fromkeys(model.audit_columns, get_load_timestamp(self.loaded_at))
        )

    def execute(self, name: str, command: str = "build") -> ModelResult:
        """Execute a command on a single model, then report and record the result.

        Test failures and exceptions are captured in the result; use ``raise_on_failure`` to
        raise them. Only an unknown model, command or setting raises here.
        """
        model = self.project.model(name)
        validate_command(command)
        sql_settings = settings.to_spark_settings(self.settings_of(name))
        started_at = local_time()
        timer_start = time.monotonic()
        try:
            with using(self.warehouse.spark, sql_settings):
                result = self._execute(model, command)
        except Exception as error:
            log.exception("%s %s raised", command, name)
            result = ModelResult(name, command, error=error)
        return self._recorded(result, started_at, time.monotonic() - timer_start)

    def execute_all(
        self, names: Iterable[str] | None = None, command: str = "build"
    ) -> list[ModelResult]:
        """Execute a command on the given models (all by default) in dependency order.

        Independent models run concurrently and fail independently. If an upstream model does
        not succeed, its downstream models are skipped and their tables are left unchanged.
        Models with SQL settings run one at a time, because those settings are session-wide.
        """
        names = list(self.project.models if names is None else dict.fromkeys(names))
        results: dict[str, ModelResult] = {}

        def get_dependencies(name: str) -> set[str]:
            return (
                set()
                if command == "test"
                else set(self.project.needs(name)).intersection(names)
            )

        def can_run_concurrently(name: str) -> bool:
            return not settings.to_spark_settings(self.settings_of(name))

        def execute_or_skip(name: str) -> ModelResult:
            if all(
                results[dependency].succeeded for dependency in get_dependencies(name)
            ):
                return self.execute(name, command)
            return self._recorded(
                ModelResult(name, command, skipped=True), local_time(), 0.0
            )

        while pending := [name for name in names if name not in results]:
            ready = [
                name for name in pending if get_dependencies(name).isdisjoint(pending)
            ]
            ready = [name for name in ready if can_run_concurrently(name)] or ready[:1]
            results.update(
                zip(
                    ready, map_in_parallel(self.warehouse.spark, execute_or_skip, ready)
                )
            )
        unsuccessful = [name for name in names if not results[name].succeeded]
        if unsuccessful:
            log.warning(
                "run %s: %s failed for %s",
                self.run_id,
                command,
                ", ".join(unsuccessful),
            )
        else:
            log.info("run %s: %s succeeded", self.run_id, command)
        return [results[name] for name in names]

    def store(self, *names: str) -> list[ModelResult]:
        """Materialize ``names`` and their upstream models without testing. Raise on any error."""
        results = self.execute_all(self.project.with_upstream(*names), "run")
        raise_on_error(results)
        return results

    def store_and_test(self, *names: str) -> list[ModelResult]:
        """Materialize, then test, ``names`` and their upstream models. Failed tests don't raise."""
        results = self.execute_all(
            [result.model_name for result in self.store(*names)], "test"
        )
        raise_on_error(results)
        return results

    def _execute(self, model: Model, command: str) -> ModelResult:
        table = self.table(model.name)
        if command == "test":
            return self._measure(model, command, table)
        if table.note("run_id") == self.run_id:
            # The previous attempt may have stopped between the commit and the catalog update.
            table.register()
            return self._measure(model, command, table)

        is_incremental = (
            bool(model.merge_key) and not self.full_refresh and table.exists()
        )
        draft, quarantine_draft = self._write_drafts(model, table, is_incremental)
        test_result = None
        if command == "build" and self.publish_only_if_passed:
            head = table.current()
            candidate_df = (
                table.read(head.with_draft(draft))
                if is_incremental
                else table.read_draft(draft)
            )
            test_result = run_tests(candidate_df, table.name, model.checks, command)
            if not test_result.succeeded:
                return test_result

        metadata = {
            "run_id": self.run_id,
            "attempt": self.attempt,
            "quarantined_rows": 0,
        }
        metadata["settings"] = settings.get_active_settings(self.warehouse.spark)
        if quarantine_draft:
            metadata["quarantined_rows"] = table.read_draft(quarantine_draft).count()
            self.quarantine_table(model.name).replace(quarantine_draft, metadata)
        if is_incremental:
            table.merge(draft, notes=metadata)
            compact_if_due(table)
        else:
            table.replace(draft, metadata)
        return dataclasses.replace(
            self._measure(model, command, table, test_result), published=True
        )

    def _write_drafts(
        self, model: Model, table: Table, is_incremental: bool
    ) -> tuple[Draft, Draft | None]:
        """Write the model's output draft, plus a quarantine draft if quarantine applies."""
        df = self.select(model.name)
        quarantine_draft = None
        if self.quarantine and not self.project.needs(model.name):
            error_checks = [
                check for check in model.checks if check.severity == "ERROR"
            ]
            draft, quarantine_draft = write_valid_and_quarantine_drafts(
                table, df, error_checks
            )
        else:
            draft = table.write_draft(df) if is_incremental else table.write_base(df)
        table.require_sound_keys(draft)
        return draft, quarantine_draft

    def _measure(
        self,
        model: Model,
        command: str,
        table: Table,
        test_result: ModelResult | None = None,
    ) -> ModelResult:
        """Build the result for a published table, including tests unless the command is ``run``."""
        if test_result is None and command != "run":
            test_result = run_tests(table.read(), table.name, model.checks, command)
        return dataclasses.replace(
            test_result or ModelResult(model.name, command),
            attempt=table.note("attempt"),
            quarantined_rows=table.note("quarantined_rows", 0),
        )

    def _input(self, name: str) -> DataFrame:
        if name in self.project.models:
            return self.table(name).read()
        return (
            self.sources(name) if self.sources else self.warehouse.read(f"raw.{name}")
        )

    def _recorded(
        self, result: ModelResult, started_at: datetime, elapsed_seconds: float
    ) -> ModelResult:
        result.report()
        run_log.record(self.warehouse, result, started_at, elapsed_seconds)
        return result


def validate_command(command: str) -> None:
    if command not in COMMANDS:
        raise ValueError(
            f"unknown command {command!r}; choose from {', '.join(COMMANDS)}"
        )
