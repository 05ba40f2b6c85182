import shlex
import shutil

import pytest

from martworks import cli
from martworks.jobs.builds_sql import STAGED_SALES
from martworks.sources.raw import source_path
from martworks.tables.warehouse import Warehouse
from tests.compare import assert_matches_sql


@pytest.fixture
def stored(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def martworks(spark, stored):
    def run(command: str) -> int:
        args = cli.make_parser().parse_args(
            [*shlex.split(command), "--warehouse", stored.root]
        )
        return cli.dispatch(spark, args)

    return run


def test_end_to_end_from_dirty_sources_to_csv_export(
    martworks, stored, odd_dir, tmp_path, capsys
):
    assert martworks("build") == cli.ERROR
    assert martworks(f"load --sources {odd_dir}") == cli.SUCCESS
    assert martworks("build orders --with-upstream") == cli.FAILED_CHECK
    assert martworks("export") == cli.ERROR
    assert martworks("build --quarantine") == cli.SUCCESS
    assert martworks("compact marts.orders") == cli.SUCCESS
    assert martworks("test orders") == cli.SUCCESS
    assert martworks(f"export --outbound {tmp_path}/outbound") == cli.SUCCESS
    assert len(list(tmp_path.glob("outbound/*orders_*_*.csv"))) == 2

    capsys.readouterr()
    assert (
        martworks("history marts.orders") == martworks("report streaks") == cli.SUCCESS
    )
    assert martworks("validate --max-age-hours 0") == cli.FAILED_CHECK
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("compact", "unique_orders_", "columns_match: True")
    )


def test_skew_workload_runs_without_sources(martworks, stored):
    assert martworks("build orders --with-upstream --skewed-orders 2000") == cli.SUCCESS
    assert stored.read("marts.orders").count() == 51


def test_reads_catalog_sources_with_timezone_aware_timestamps(
    spark, martworks, stored, odd_dir
):
    sales_df = spark.read.parquet(source_path(odd_dir, "raw_sales"))
    tz_aware_df = sales_df.withColumn(
        "updated_at", sales_df.updated_at.cast("timestamp")
    )
    stored.publish("lake.raw_sales", tz_aware_df)
    assert martworks("run stg_sales --source-database lake") == cli.SUCCESS
    assert_matches_sql(stored.read("staging.stg_sales"), odd_dir, STAGED_SALES)


def test_follow_ingests_each_inbox_file_exactly_once(
    spark, martworks, stored, odd_dir, tmp_path
):
    sales_path = source_path(odd_dir, "raw_sales")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name in ("first", "second"):
        shutil.copy(sales_path, inbox / f"{name}.parquet")
        assert martworks(f"follow stage_sales --inbox {inbox}") == cli.SUCCESS
    assert (
        stored.read("staging.stg_sales").count()
        == 2 * spark.read.parquet(sales_path).count()
    )


def test_job_writes_full_result(spark, martworks, odd_dir, tmp_path):
    assert (
        martworks(f"job source_freshness --sources {odd_dir} --output {tmp_path}/ages")
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/ages").count() == 5


def test_job_accepts_parameters_and_fails_when_checks_fail(
    spark, martworks, odd_dir, tmp_path
):
    job_command = f"job --sources {odd_dir}"
    assert martworks(f"{job_command} run_one_model") == cli.FAILED_CHECK
    assert (
        martworks(f"{job_command} run_one_model --set must_succeed=true")
        == cli.FAILED_CHECK
    )
    assert (
        martworks(f"{job_command} run_one_model --set model=orders --set command=run")
        == cli.SUCCESS
    )
    assert martworks(f"{job_command} run_one_model --set nothing=1") == cli.ERROR

    validate_command = f"{job_command} validate_staged_sales --set now=2026-01-02T01:00"
    assert martworks(f"{validate_command} --set max_age=1h") == cli.SUCCESS
    assert martworks(f"{validate_command} --set max_age=59m") == cli.FAILED_CHECK
    assert (
        martworks(
            f"{job_command} top_products_by_region --set top=1 --output {tmp_path}/top"
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/top").agg({"product_rank": "max"}).first()[0]
        == 1
    )


def test_run_variables_set_file_format(spark, martworks, stored, odd_dir):
    for file_format in ("orc", "parquet"):
        assert (
            martworks(f"run stg_sales --sources {odd_dir} --var format={file_format}")
            == 0
        )
        sales_df = spark.table("staging.stg_sales")
        assert all(path.endswith(file_format) for path in sales_df.inputFiles())
        assert_matches_sql(sales_df, odd_dir, STAGED_SALES)
    for variable in ("format=csv", "fromat=orc", "shuffle_partitions=many"):
        assert (
            martworks(f"run stg_sales --sources {odd_dir} --var {variable}")
            == cli.ERROR
        )
