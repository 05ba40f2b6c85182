"""Jobs that run the project's models and report the results."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from martworks.operators.combine import create_literal_df, union_with_labels
from martworks.plans import run_log
from martworks.plans.project import INCREMENTAL_ORDERS, PROJECT, Project
from martworks.plans.results import raise_on_error, raise_on_failure, summarize
from martworks.plans.runner import Run, validate_command
from martworks.plans.settings import Settings
from martworks.quality.run_history import check_results
from martworks.session import WAREHOUSE_TIME_ZONE, map_in_parallel
from martworks.sources.raw import read_verified_source
from martworks.tables.catalog import get_stored_format
from martworks.tables.warehouse import Warehouse

PROJECT_SETTINGS = {
    "format": "parquet",
    "time_zone": WAREHOUSE_TIME_ZONE,
    "adaptive": True,
    "shuffle_partitions": 64,
}
RUN_VARIABLES = {"format": "orc"}
MODEL_SETTINGS = {
    "stg_sales": {"format": "parquet"},
    "stg_raw_customers": {"shuffle_partitions": 16},
    "orders": {"adaptive": False},
}


def run_one_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model: str = "customer_orders",
    command: str = "build",
    must_succeed: bool = False,
) -> DataFrame:
    """Run, test or build one model. Upstream tables are materialized only if they are missing.

    Failures are reported in ``succeeded`` and ``error_detail``, or raised if ``must_succeed``
    is set.
    """
    validate_command(command)
    run = Run.over(spark, data_dir, warehouse)
    upstream = run.project.with_upstream(model)[:-1]
    missing = [name for name in upstream if not run.table(name).exists()]
    raise_on_error(run.execute_all(missing, "run"))

    result = run.execute(model, command)
    if must_succeed:
        raise_on_failure([result])
    if result.succeeded and result.row_count is None:
        result = dataclasses.replace(result, row_count=run.stored_rows(model).count())
    metrics = ("row_count", "test_count", "tests_passed")
    return summarize(
        spark, [result], "model_name", "command", *metrics, "succeeded", "error_detail"
    )


def run_all_models(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build every model. On test failure, keep the model's table but skip downstream models."""
    results = Run.over(spark, data_dir, warehouse).execute_all()
    raise_on_error(results)
    metrics = ("row_count", "test_count", "tests_passed")
    return summarize(spark, results, "model_name", "status", *metrics)


def run_all_models_with_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build every model from dirty sources, quarantining rows that would fail a test."""
    results = Run.over(spark, data_dir, warehouse, quarantine=True).execute_all()
    raise_on_failure(results)
    return summarize(
        spark, results, "model_name", "row_count", "quarantined_rows", "tests_passed"
    )


def run_configured_project(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    variables: Settings = RUN_VARIABLES,
    project_settings: Settings = PROJECT_SETTINGS,
    model_settings: Mapping[str, Settings] = MODEL_SETTINGS,
) -> DataFrame:
    """Materialize and test every model with its own file format and Spark SQL settings.

    Reports each table's format from the catalog and the effective session settings at build time.
    Test failures are logged but do not fail the job.
    """
    project = PROJECT.configured(project_settings, model_settings)
    run = Run.over(spark, data_dir, warehouse, project=project, variables=variables)
    run.store_and_test(*project.models)

    def describe_model(name: str) -> tuple:
        table = run.table(name)
        file_format = get_stored_format(spark, table.name)
        row_count = spark.table(table.name).count()
        return (name, file_format, *table.note("settings").values(), row_count)

    return create_literal_df(
        spark,
        map_in_parallel(spark, describe_model, project.models),
        "model_name string, file_format string, time_zone string, adaptive boolean, "
        "shuffle_partitions int, row_count bigint",
    )


def run_incremental_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the incremental orders model from the source, then the change feed, and return it.

    Both runs use the same model: the first creates the table and the second upserts into it. The
    latest batch takes precedence, and each order keeps the ``change_id`` of the applied change.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    sources = ("raw_orders", "raw_order_updates")
    for source_df in [
        read_verified_source(spark, data_dir, source) for source in sources
    ]:
        run = Run(
            warehouse, {"raw_orders": source_df}.get, Project([INCREMENTAL_ORDERS])
        )
        raise_on_failure(run.execute_all())
    return run.stored_rows(INCREMENTAL_ORDERS.name)


def logged_check_results(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize and test every model, then read the test results from the warehouse's run log."""
    run = Run.over(spark, data_dir, warehouse)
    log_ids = [result.log_id for result in run.store_and_test(*run.project.models)]
    results_df = check_results(
        run_log.read(run.warehouse).filter(col("run_id").isin(log_ids))
    )
    return results_df.select("check_name", "passed", "message", "severity")


def resume_run_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate resuming an interrupted run and report which attempt published each table.

    The first attempt stops with a mart written but not published. The retry recovers using only
    the run ID and the warehouse directory.
    """
    first_attempt = Run.over(spark, data_dir)
    models = first_attempt.project.models
    first_attempt.store(*(name for name in models if models[name].layer == "staging"))
    first_attempt.table("customer_orders").write_draft(
        first_attempt.select("customer_orders")
    )

    second_attempt = dataclasses.replace(first_attempt, attempt=2)
    summaries = {
        result.model_name: second_attempt.stored_rows(result.model_name).agg(
            lit(result.attempt).alias("attempt"), count("*").alias("row_count")
        )
        for result in second_attempt.store(*models)
    }
    return union_with_labels(summaries, "model_name")
