"""Build, test and maintain a warehouse.

The exit code is 0 on success, 1 if a data test or a validation failed, and 2 for any other error.
"""

from __future__ import annotations

import argparse
import functools
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martworks import jobs
from martworks.jobs.loads import load_raw_layer
from martworks.parameters import named_value, parse_arguments
from martworks.plans import extracts, run_log
from martworks.plans.project import PROJECT, STG_SALES, skew_workload
from martworks.plans.results import RunFailed, summarize
from martworks.plans.runner import Run, new_run_id
from martworks.quality import run_history
from martworks.quality.validation import validate_load
from martworks.scratch import scratch_space
from martworks.session import build_session, local_time
from martworks.sources.raw import SALES_SCHEMA, read_source_stream, read_verified_source
from martworks.streaming.flows import FLOWS
from martworks.tables.compaction import TARGET_FILE_BYTES, compact
from martworks.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

SUCCESS, FAILED_CHECK, ERROR = 0, 1, 2
MAX_DISPLAY_ROWS = 50
MEBIBYTE = 1024 * 1024
KEY_VALUE_ARG_OPTIONS = {
    "action": "append",
    "default": [],
    "type": named_value,
    "metavar": "NAME=VALUE",
}

MODEL_COMMANDS = {
    "build": "Store models and run their tests.",
    "run": "Store models without testing them.",
    "test": "Test the stored tables of models.",
}
REPORTS = {
    "checks": run_history.check_results,
    "summaries": run_history.summaries,
    "failures": run_history.failure_details,
    "streaks": run_history.failure_streaks,
    "slow": run_history.slow_runs,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the command in its own Spark session and return the exit code."""
    args = make_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martworks").setLevel(logging.INFO)
    with build_session(f"martworks {args.command}", settings=dict(args.conf)) as spark:
        return dispatch(spark, args)


def dispatch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command in the given Spark session and return its exit code."""
    try:
        with scratch_space(spark):
            root = args.warehouse
            return args.handler(
                Warehouse(spark, root) if root else Warehouse.scratch(spark), args
            )
    except RunFailed as exc:
        log.error("%s", exc)
        return ERROR if any(result.error for result in exc.results) else FAILED_CHECK
    except Exception:
        log.exception("%s could not be carried out", args.command)
        return ERROR


def make_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, help_text: str = "") -> Callable:
        help_text = help_text or handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--warehouse", required=name != "job", help="the warehouse's folder"
        )
        subparser.add_argument(
            "--conf", **KEY_VALUE_ARG_OPTIONS, help="a Spark setting"
        )
        subparser.set_defaults(handler=handler)
        return subparser.add_argument

    for name, help_text in MODEL_COMMANDS.items():
        add_arg = add_command(name, _execute_models, help_text)
        add_flag = functools.partial(add_arg, action="store_true")
        add_arg(
            "models", nargs="*", help=f"of {', '.join(PROJECT.models)}; all by default"
        )
        add_arg("--sources", help="read this folder's files instead of the raw tables")
        add_arg(
            "--source-database",
            help="read this database's tables instead of the raw tables",
        )
        add_arg(
            "--run-id",
            default=new_run_id(),
            help="give a stopped run's id to resume it",
        )
        add_arg(
            "--attempt",
            type=int,
            default=1,
            help="the number of this attempt at the run",
        )
        add_arg(
            "--skewed-orders",
            type=int,
            metavar="N",
            help="stage N generated, skewed orders",
        )
        add_arg(
            "--var",
            **KEY_VALUE_ARG_OPTIONS,
            help="a run variable, such as format=orc or adaptive=false",
        )
        add_flag("--with-upstream", help="include all models that the named ones read")
        add_flag("--quarantine", help="set aside source rows that would fail a test")
        add_flag(
            "--publish-only-if-passed",
            help="keep the old table if a build fails a test",
        )
        add_flag("--full-refresh", help="rebuild incremental models too")

    add_arg = add_command("load", _load)
    add_arg("--sources", required=True, help="the folder with the source files")
    add_arg = add_command("validate", _validate)
    add_arg("--max-age-hours", type=float, default=48)
    add_arg = add_command("export", _export)
    add_arg(
        "--outbound",
        help="where the extracts go; _outbound in the warehouse by default",
    )
    add_arg = add_command("follow", _stream_inbox)
    add_arg("flow", choices=FLOWS)
    add_arg(
        "--inbox", required=True, help="the folder in which the source's files arrive"
    )
    add_arg(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running instead of catching up once",
    )
    add_arg(
        "--max-increment-mb",
        type=int,
        default=0,
        help="take a backlog in steps of this size",
    )
    add_arg = add_command("report", _report)
    add_arg("name", choices=REPORTS)
    add_arg("--output", help="write the whole result to this new Parquet folder")
    add_arg = add_command("history", _history)
    add_arg("table", help="such as marts.orders")
    add_arg = add_command("compact", _compact)
    add_arg("table", help="such as raw.raw_orders")
    add_arg("--target-mb", type=int, default=TARGET_FILE_BYTES // MEBIBYTE)
    add_arg = add_command("job", _job)
    add_arg(
        "name", choices=jobs.discover_jobs(), metavar="name", help="one of %(choices)s"
    )
    add_arg("--sources", required=True, help="the folder with the source files")
    add_arg("--output", help="write the whole result to this new Parquet folder")
    add_arg(
        "--set",
        **KEY_VALUE_ARG_OPTIONS,
        help="a parameter of the job, such as look_back=36h or top=3",
    )
    return parser


def _execute_models(warehouse: Warehouse, args: argparse.Namespace) -> int:
    spark = warehouse.spark
    project = (
        PROJECT
        if args.skewed_orders is None
        else skew_workload(spark, args.skewed_orders)
    )
    run = Run(
        warehouse,
        _get_source_reader(spark, args),
        project,
        run_id=args.run_id,
        attempt=args.attempt,
        publish_only_if_passed=args.publish_only_if_passed,
        quarantine=args.quarantine,
        full_refresh=args.full_refresh,
        variables=dict(args.var),
    )
    log.info("run %s, attempt %d", run.run_id, run.attempt)
    model_names = (
        project.with_upstream(*args.models) if args.with_upstream else args.models
    )
    results = run.execute_all(model_names or None, args.command)
    columns = (
        "model_name",
        "status",
        "row_count",
        "test_count",
        "tests_passed",
        "error_detail",
    )
    _write_or_show(summarize(spark, results, *columns))
    if any(result.error for result in results):
        return ERROR
    return SUCCESS if all(result.succeeded for result in results) else FAILED_CHECK


def _get_source_reader(
    spark: SparkSession, args: argparse.Namespace
) -> Callable[[str], DataFrame] | None:
    if args.sources:
        return lambda name: read_verified_source(spark, args.sources, name)
    if args.source_database:
        return lambda name: spark.table(f"{args.source_database}.{name}")
    return None


def _load(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Create the layers and raw tables, and append the source files not loaded yet."""
    return _write_or_show(load_raw_layer(warehouse.spark, args.sources, warehouse))


def _validate(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Validate the staged sales table's catalog registration, schema, row count and freshness."""
    warehouse.attach()
    name = warehouse.table(STG_SALES.table_name).name
    max_age = timedelta(hours=args.max_age_hours)
    (result,) = validate_load(
        warehouse.spark, name, SALES_SCHEMA, local_time(), max_age
    ).collect()
    for check, value in result.asDict().items():
        print(f"{check}: {value}")
    return SUCCESS if result.all_passed else FAILED_CHECK


def _export(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Export both materialized marts to timestamped CSV files."""
    return _write_or_show(
        extracts.deliver_marts(warehouse, local_time(), args.outbound)
    )


def _stream_inbox(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Stream new files from an inbox directory into a table."""
    flow = FLOWS[args.flow]
    max_bytes = args.max_increment_mb * MEBIBYTE
    stream_df = read_source_stream(warehouse.spark, args.inbox, flow.source, max_bytes)
    trigger = (
        {"processingTime": f"{args.every} seconds"}
        if args.every
        else {"availableNow": True}
    )
    flow.writer(stream_df, warehouse).trigger(**trigger).start().awaitTermination()
    return SUCCESS


def _report(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Report on the warehouse's past runs."""
    return _write_or_show(REPORTS[args.name](run_log.read(warehouse)), args.output)


def _history(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """List the versions of a table."""
    for version in warehouse.table(args.table).history():
        files = sum(p.files for p in version.parts)
        size = sum(p.size for p in version.parts)
        print(
            version.number,
            version.committed_at,
            version.operation,
            f"{files} files, {size} B",
        )
    return SUCCESS


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Compact a table into fewer, larger files."""
    compact(warehouse.table(args.table), args.target_mb * MEBIBYTE)
    return SUCCESS


def _job(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Run a built-in job. Its tables are temporary unless a warehouse is given."""
    job = jobs.discover_jobs()[args.name]
    started_at = local_time()
    df = job(
        warehouse.spark, args.sources, **parse_arguments(job, dict(args.set), warehouse)
    )
    _write_or_show(df, args.output)
    failures_df = run_log.read(warehouse).filter(
        f"NOT succeeded AND started_at >= '{started_at}'"
    )
    is_invalid = (
        "all_passed" in df.columns and not df.filter(~col("all_passed")).isEmpty()
    )
    return FAILED_CHECK if is_invalid or not failures_df.isEmpty() else SUCCESS


def _write_or_show(df: DataFrame, output_path: str | None = None) -> int:
    """Write ``df`` to ``output_path`` as Parquet, or show its first rows if no path is given."""
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=120)
    return SUCCESS
