"""The warehouse's run log, stored with the same schema as the ``run_results`` source.

The reports in ``martworks.quality.run_history`` therefore work on both.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame

from martworks.plans.results import CheckResult, ModelResult
from martworks.sources.raw import RUN_RESULTS_SCHEMA
from martworks.tables.warehouse import Warehouse

PACKAGE = "martworks"


def record(
    warehouse: Warehouse,
    result: ModelResult,
    started_at: datetime,
    elapsed_seconds: float,
) -> None:
    """Log one model's result to its own file, avoiding write contention between concurrent runs."""
    entries = [
        _model_entry(result, elapsed_seconds),
        *map(_test_entry, result.checks or ()),
    ]
    row = {
        "run_id": result.log_id,
        "model_name": result.model_name,
        "command": result.command,
        "started_at": started_at.isoformat(),
        "succeeded": result.succeeded,
        "runner_error": result.exception_text,
        "results_json": json.dumps({"metadata": {}, "results": entries}),
    }
    warehouse.files.write_text(
        f"{_run_log_dir(warehouse)}/{result.log_id}.json", json.dumps(row)
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Read the warehouse's run log, with one row for each time a run processed a model."""
    warehouse.files.make_folder(_run_log_dir(warehouse))
    return warehouse.spark.read.schema(RUN_RESULTS_SCHEMA).json(_run_log_dir(warehouse))


def _model_entry(result: ModelResult, elapsed_seconds: float) -> dict:
    return {
        "unique_id": f"model.{PACKAGE}.{result.model_name}",
        # A failed check gets its own entry; the model itself was built successfully.
        "status": "success" if result.status == "failed" else result.status,
        "message": None if result.row_count is None else f"{result.row_count} rows",
        "execution_time": elapsed_seconds,
    }


def _test_entry(check: CheckResult) -> dict:
    return {
        "unique_id": f"test.{PACKAGE}.{check.name}",
        "status": check.status,
        "message": None if check.passed else f"{check.failures} failures",
        "severity": check.severity,
        "compiled_code": check.sql,
    }


def _run_log_dir(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/_runs"
