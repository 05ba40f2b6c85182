import dataclasses
from datetime import UTC, datetime, timedelta

import pytest

from martworks.jobs import builds, loads, runs
from martworks.operators.checks import not_null, unique
from martworks.operators.combine import create_literal_df
from martworks.plans import settings
from martworks.plans.project import Model, Project
from martworks.plans.results import RunFailed, raise_on_failure
from martworks.plans.runner import Run
from martworks.quality.validation import validate_load
from martworks.sources.raw import SALES_SCHEMA, read_verified_source
from martworks.tables.warehouse import LAYERS
from tests.compare import assert_same_rows
from tests.plans import UNSCALABLE_PLAN_PATTERN, get_physical_plan, recorded_writes

VALID_ROWS = [("a", 1), ("b", None)]
INVALID_ROWS = [("c", 1), ("c", 2), (None, 3), ("d", 4)]

STAGING_MODEL = Model(
    "staged",
    "staging",
    ["source"],
    lambda df: df,
    [not_null("id"), unique("id"), not_null("value", "WARN")],
)
MART_MODEL = Model(
    "mart", "marts", ["staged"], lambda df: df.select("id"), [unique("id")]
)
INDEPENDENT_MODEL = Model("other", "staging", ["source"], lambda df: df)
PROJECT = Project([STAGING_MODEL, MART_MODEL, INDEPENDENT_MODEL])
INCREMENTAL_PROJECT = Project([dataclasses.replace(STAGING_MODEL, merge_key=("id",))])


@pytest.fixture
def run_on(spark, warehouse):
    def create_run(rows, project=PROJECT, **options):
        source_df = create_literal_df(spark, rows, "id string, value int")
        return Run(warehouse, lambda name: source_df, project, **options)

    return create_run


def get_statuses(results):
    return [result.status for result in results]


def test_warning_does_not_fail_model(run_on):
    results = run_on(VALID_ROWS).execute_all()
    assert get_statuses(results) == ["success"] * 3
    assert (results[0].test_count, results[0].tests_passed) == (3, 2)


def test_model_with_failed_checks_is_written_and_downstream_models_are_skipped(run_on):
    run_on(VALID_ROWS).execute_all()
    run = run_on(INVALID_ROWS)
    results = run.execute_all()
    assert get_statuses(results) == ["failed", "skipped", "success"]
    assert_same_rows(run.stored_rows("staged"), INVALID_ROWS)
    assert_same_rows(run.stored_rows("mart"), [("a",), ("b",)])
    expected_message = (
        "build failed for model staged: not_null_staged_id: 1; unique_staged_id: 1"
    )
    with pytest.raises(RunFailed, match=expected_message):
        raise_on_failure(results)


def test_exception_stops_only_failing_model_and_downstream_models(run_on):
    broken_model = dataclasses.replace(
        STAGING_MODEL, select=lambda df: df.select("missing")
    )
    results = run_on(VALID_ROWS, PROJECT.with_model(broken_model)).execute_all()
    assert get_statuses(results) == ["error", "skipped", "success"]
    assert results[0].error_detail.startswith("exception: AnalysisException")


def test_run_command_only_writes_and_test_command_only_validates(run_on):
    run = run_on(INVALID_ROWS)
    assert run.execute("staged", "test").status == "error"
    result = run.execute("staged", "run")
    assert result.succeeded and result.test_count is None
    assert run_on(VALID_ROWS).execute("staged", "test").status == "failed"
    assert len(run.table("staged").history()) == 1 and not run.table("mart").exists()


def test_failed_quality_gate_keeps_last_valid_version_published(run_on):
    assert run_on(VALID_ROWS, publish_only_if_passed=True).execute("staged").published
    run = run_on(INVALID_ROWS, publish_only_if_passed=True)
    assert not run.execute("staged").published
    assert_same_rows(run.stored_rows("staged"), VALID_ROWS)


def test_each_run_overwrites_quarantine_table(run_on):
    run = run_on(INVALID_ROWS, quarantine=True)
    assert run.execute("staged").quarantined_rows == 3
    assert_same_rows(run.stored_rows("staged"), [("d", 4)])
    quarantine_table = run.quarantine_table("staged")
    assert_same_rows(
        quarantine_table.read().select("value", "failed_tests"),
        [(1, "unique_id"), (2, "unique_id"), (3, "not_null_id")],
    )
    run_on(VALID_ROWS, quarantine=True).execute("staged")
    assert quarantine_table.read().isEmpty()


def test_resumed_run_builds_only_missing_models(spark, run_on):
    first_run = run_on(VALID_ROWS)
    first_run.execute("staged")
    spark.sql(f"DROP TABLE {first_run.table('staged').name}")
    retry_results = dataclasses.replace(first_run, attempt=2).execute_all()
    assert spark.catalog.tableExists(first_run.table("staged").name)
    assert [(r.published, r.attempt) for r in retry_results] == [
        (False, 1),
        (True, 2),
        (True, 2),
    ]
    assert not any(
        r.published for r in dataclasses.replace(first_run, attempt=3).execute_all()
    )


def test_incremental_model_is_created_then_upserted(run_on):
    run_on(VALID_ROWS, INCREMENTAL_PROJECT).execute("staged")
    upsert_run = run_on(
        [("a", None), ("c", 3)], INCREMENTAL_PROJECT, publish_only_if_passed=True
    )
    assert upsert_run.execute("staged").row_count == 3
    assert (
        "1 null and 1 repeated keys"
        in run_on(INVALID_ROWS, INCREMENTAL_PROJECT).execute("staged").error_detail
    )
    assert_same_rows(
        upsert_run.stored_rows("staged"), [("a", None), ("b", None), ("c", 3)]
    )
    run_on([("z", 9)], INCREMENTAL_PROJECT, full_refresh=True).execute("staged")
    assert_same_rows(upsert_run.stored_rows("staged"), [("z", 9)])


def test_project_requires_unique_models_in_topological_order():
    assert PROJECT.with_upstream("mart") == ["staged", "mart"]
    for models in ([MART_MODEL, STAGING_MODEL], [STAGING_MODEL, STAGING_MODEL]):
        with pytest.raises(ValueError, match="listed once"):
            Project(models)


def test_run_one_model_rejects_unknown_names_and_raises_on_failure(
    spark, odd_dir, warehouse
):
    with pytest.raises(ValueError, match="unknown model"):
        runs.run_one_model(spark, odd_dir, warehouse, model="nothing")
    with pytest.raises(ValueError, match="unknown command"):
        runs.run_one_model(spark, odd_dir, warehouse, command="nothing")
    assert warehouse.tables() == []
    with pytest.raises(RunFailed, match="not_null_orders_customer_id: 1"):
        runs.run_one_model(spark, odd_dir, warehouse, "orders", must_succeed=True)


def test_all_rows_share_one_load_timestamp(spark, odd_dir, warehouse):
    started_at = datetime.now(UTC)
    builds.build_orders_mart(spark, odd_dir, warehouse)
    timestamps_df = (
        warehouse.read("marts.orders").select("processed_at", "etl_at").distinct()
    )
    (row,) = timestamps_df.toArrow().to_pylist()
    assert started_at <= row["processed_at"] == row["etl_at"] <= datetime.now(UTC)


def test_raw_layer_load_is_idempotent(spark, odd_dir, warehouse):
    initial_inventory_df = loads.load_raw_layer(spark, odd_dir, warehouse)
    assert_same_rows(
        loads.load_raw_layer(spark, odd_dir, warehouse), initial_inventory_df
    )
    for layer in LAYERS:
        location = spark.catalog.getDatabase(warehouse.database(layer)).locationUri
        assert location == f"{warehouse.root}/{layer}"


def test_source_with_schema_mismatch_is_rejected(spark, tmp_path):
    create_literal_df(spark, [], SALES_SCHEMA).drop("region").write.parquet(
        f"{tmp_path}/raw_sales.parquet"
    )
    with pytest.raises(ValueError, match="raw_sales is declared as"):
        read_verified_source(spark, str(tmp_path), "raw_sales")


def test_validation_reports_missing_database_table_or_columns(spark, warehouse):
    warehouse.publish("staging.misshapen", spark.range(2))
    staging_db = warehouse.database("staging")
    cases = {
        "nowhere.sales": (False, False, False, 0),
        f"{staging_db}.nothing": (True, False, False, 0),
        f"{staging_db}.misshapen": (True, True, False, 2),
    }
    for table_name, expected in cases.items():
        actual_df = validate_load(
            spark, table_name, SALES_SCHEMA, datetime(2026, 1, 2), timedelta(days=2)
        )
        assert_same_rows(actual_df, [(*expected, None, False, 5, False)])


def test_model_settings_are_isolated_even_after_error(spark, warehouse):
    settings_by_model = {}
    original_settings = settings.get_active_settings(spark)

    def create_model(name: str, **overrides) -> Model:
        def select():
            settings_by_model[name] = settings.get_active_settings(spark)
            return spark.range(1).selectExpr(
                f"assert_true('{name}' != 'broken') IS NULL AS fine"
            )

        return Model(name, "staging", (), select, settings=overrides)

    models = [
        create_model("broken", adaptive=False),
        create_model("tuned", shuffle_partitions=3),
        create_model("plain"),
    ]
    project = Project(models, {"shuffle_partitions": 5, "time_zone": "UTC"})
    results = Run(
        warehouse, project=project, variables={"shuffle_partitions": 7}
    ).execute_all()
    assert [result.status for result in results] == ["error", "success", "success"]
    assert [
        tuple(model_settings.values()) for model_settings in settings_by_model.values()
    ] == [
        ("UTC", False, 7),
        ("UTC", True, 3),
        ("UTC", True, 7),
    ]
    assert settings.get_active_settings(spark) == original_settings


def test_cross_join_in_model_is_detected_in_write_plans(spark, warehouse):
    pairs_df = spark.range(2).crossJoin(spark.range(2).toDF("other"))
    cross_join_model = Model("pairs", "marts", (), lambda: pairs_df)
    with recorded_writes() as written_dfs:
        Run(warehouse, project=Project([cross_join_model])).store("pairs")
    assert any(
        UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(df)) for df in written_dfs
    )
