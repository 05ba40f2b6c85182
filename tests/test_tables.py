from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from martworks.operators.combine import create_literal_df
from martworks.tables import compaction
from martworks.tables.changes import read_appended_rows, read_before_and_after_rows
from martworks.tables.compaction import compact, compact_if_due
from martworks.tables.table import TableNotFoundError
from martworks.tables.versions import Layout
from martworks.tables.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.plans import get_physical_plan, shuffled_rows

KEYED_LAYOUT = Layout(key=("id",))


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, pairs, "id string, value int")


def assert_table_rows(table, *expected):
    """Assert that both a direct read and a catalog read return the expected rows."""
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.spark.table(table.name), expected)


def test_replace_is_invisible_until_commit_and_retains_previous_version(
    warehouse, rows
):
    table = warehouse.table("marts.t")
    first_version = table.replace(rows(("a", 1)))
    draft = table.write_draft(table.read().selectExpr("id", "value + 1 AS value"))
    assert_table_rows(table, ("a", 1))
    table.replace(draft)
    assert_table_rows(table, ("a", 2))
    assert_same_rows(table.read(first_version), [("a", 1)])


def test_failed_write_leaves_table_unchanged(warehouse, rows):
    table = warehouse.table("marts.t")
    table.replace(rows(("a", 1), ("b", 0)))
    with pytest.raises(PySparkException):
        table.replace(table.read().selectExpr("id", "int(1 / value) AS value"))
    assert_table_rows(table, ("a", 1), ("b", 0))


def test_schema_change_is_allowed_on_replace_but_rejected_on_append(warehouse, rows):
    table = warehouse.table("marts.t")
    table.replace(rows(("a", 1)))
    with pytest.raises(ValueError, match="holds struct<id:string,value:int>"):
        table.append(rows(("b", 2)).drop("value"))
    table.replace(rows(("b", 2)).drop("value"))
    assert_table_rows(table, ("b",))


def test_append_is_idempotent_and_preserves_existing_files(warehouse, rows):
    table = warehouse.table("raw.t")
    existing_files = set(
        table.read(table.append(rows(("a", 1)), ["first"])).inputFiles()
    )
    table.append(rows(("a", 1), (None, None)), ["second"])
    warehouse.table("raw.t").append(rows(("z", 9)), ["second"])
    assert_table_rows(table, ("a", 1), ("a", 1), (None, None))
    assert existing_files < set(table.read().inputFiles())
    assert_same_rows(
        read_appended_rows(table, 1, table.live()), [("a", 1), (None, None)]
    )


@pytest.mark.parametrize("untouched", [0, 3000], ids=["small base", "large base"])
@pytest.mark.parametrize(
    ("layout", "writes", "expected"),
    [
        pytest.param(
            KEYED_LAYOUT,
            [[("a", 1), ("b", 2)], [("a", 3), ("c", 4)], [("a", None)]],
            [("a", None), ("b", 2), ("c", 4)],
            id="the last write wins, even with a null",
        ),
        pytest.param(
            Layout(["id"], unique=False, deleted_when="value = 0", file_format="ORC"),
            [
                [("a", 5), ("a", 6), ("b", 1)],
                [("a", 0), ("b", 0)],
                [("b", 2), ("b", 2)],
            ],
            [("b", 2), ("b", 2)],
            id="groups are deleted whole, in another format",
        ),
        pytest.param(
            Layout(["id"], null_is_key=True, deleted_when="value = 0"),
            [
                [(None, 1), ("a", 1), ("b", 1)],
                [(None, 2), ("a", 0), ("b", 0)],
                [("b", None)],
            ],
            [(None, 2), ("b", None)],
            id="keys are deleted and come back",
        ),
        pytest.param(
            Layout(["id"], unique=False, null_is_key=True),
            [
                [("a", 1), ("a", 1), (None, 1)],
                [("b", 2), (None, 2), (None, 2)],
                [("b", 3)],
            ],
            [("a", 1), ("a", 1), ("b", 3), (None, 2), (None, 2)],
            id="groups are replaced whole",
        ),
    ],
)
def test_merge_results_before_and_after_compaction(
    warehouse, rows, layout, writes, expected, untouched
):
    table = warehouse.table("staging.t", layout)
    unchanged_rows = [(f"k{n}", n + 1) for n in range(untouched)]
    table.merge(rows(*writes[0], *unchanged_rows))
    for batch in writes[1:]:
        table.merge(rows(*batch))
    assert_table_rows(table, *expected, *unchanged_rows)
    for first_part in (1, 0):
        compact(warehouse.table("staging.t"), first_part=first_part)
        assert len(table.live().parts) == first_part + 1
        assert_same_rows(table.read(), [*expected, *unchanged_rows])


@pytest.mark.parametrize("layout", [KEYED_LAYOUT, Layout(["id"], unique=False)])
def test_merge_on_read_does_not_shuffle_base(
    spark, warehouse, rows, as_if_large, layout
):
    table = warehouse.table("staging.t", layout)
    base_df = spark.range(5000).selectExpr("string(id) AS id", "1 AS value")
    table.replace(table.write_base(base_df, min_buckets=4))
    table.merge(rows(("7", 2)))
    plan_above_scan, bucketed_scan, _ = get_physical_plan(table.read()).partition(
        "Bucketed: true"
    )
    assert bucketed_scan and "Exchange" not in plan_above_scan


def test_lookup_shuffles_only_matching_rows(spark, warehouse, rows, as_if_large):
    table = warehouse.table(
        "marts.t", Layout(["id"], null_is_key=True, deleted_when="value = 0")
    )
    table.merge(
        spark.range(20_000).selectExpr("nullif(string(id), '0') AS id", "1 AS value")
    )
    table.merge(rows(("7", 2), ("8", 0), ("9", 2)))
    matched_df = table.look_up(rows(("7", 0), ("8", 0), (None, 0), ("unknown", 0)))
    assert_same_rows(matched_df, [("7", 2), (None, 1)])
    assert shuffled_rows(matched_df) < 20


def test_load_ids_are_recorded_per_version_and_cleared_on_replace(warehouse, rows):
    table = warehouse.table("raw.t")
    for load_id in ("first", "second"):
        table.append(rows((load_id, 1)), [load_id])
    assert table.live().loads == ["second"]
    assert warehouse.table("raw.t").loads() == {"first", "second"}
    table.replace(rows())
    assert not table.loads()


def test_version_diff_includes_only_upserted_keys(warehouse, rows):
    table = warehouse.table("staging.t", KEYED_LAYOUT)
    initial_version = table.merge(rows(("a", 1), ("b", 1)))
    table.merge(rows(("a", 2), ("c", 2)))
    compact(table)
    before_df, after_df = read_before_and_after_rows(
        table, initial_version, table.merge(rows(("c", 3)))
    )
    assert_same_rows(before_df, [("a", 1)])
    assert_same_rows(after_df, [("a", 2), ("c", 3)])


@pytest.mark.parametrize("unsound", [[("b", 1), ("b", 1)], [(None, 1)]])
def test_merge_rejects_duplicate_or_null_keys(warehouse, rows, unsound):
    table = warehouse.table("staging.t", KEYED_LAYOUT)
    initial_version = table.merge(rows(("a", 1)))
    with pytest.raises(ValueError, match="cannot merge on id"):
        table.merge(rows(("a", 2), *unsound))
    assert table.live() == initial_version


def test_compaction_uses_target_file_size(warehouse, rows):
    table = warehouse.table("raw.t")
    for value in range(3):
        table.append(rows(("a", value), ("a", value)))
    total_bytes = sum(part.size for part in table.live().parts)
    stats = compact(table, target_file_bytes=total_bytes // 2 + 1)
    assert (stats.row_count, stats.files_before, stats.files_after) == (6, 6, 2)
    assert compact(table).files_after == 1
    assert read_appended_rows(table, 3, table.live()).isEmpty()
    assert_table_rows(table, *[("a", value) for value in range(3)] * 2)


def test_compaction_is_not_committed_on_row_loss(warehouse, rows, monkeypatch):
    table = warehouse.table("raw.t")
    initial_version = table.append(rows(("a", 1), ("b", 2)))
    monkeypatch.setattr(
        compaction, "_write_in_files", lambda *_: table.write_draft(rows(("a", 1)))
    )
    with pytest.raises(RuntimeError, match="do not hold 2 rows"):
        compact(table)
    assert table.live() == initial_version


def test_compacting_small_appends_does_not_rewrite_large_part(warehouse, rows):
    table = warehouse.table("raw.t")
    (large_part,) = table.append(rows(*((str(n), n) for n in range(3000)))).parts
    for value in range(3):
        table.append(rows(("small", value)))
        compact_if_due(table, max_parts=2)
    assert table.live().parts[0] == large_part and len(table.live().parts) == 2
    assert (
        compact(table, target_file_bytes=large_part.size // large_part.files).row_count
        == 3
    )
    assert table.read().count() == 3003


def test_metadata_read_error_is_not_treated_as_missing_table(warehouse, rows):
    table = warehouse.table("staging.t", KEYED_LAYOUT)
    with pytest.raises(TableNotFoundError):
        table.read()
    table.merge(rows(("a", 1)))
    (version_file,) = Path(table.root.removeprefix("file:"), "_versions").glob("*.json")
    # Deliberately corrupt the version metadata to trigger a checksum error.
    version_file.write_text("{")
    with pytest.raises(Py4JJavaError, match="Checksum"):
        warehouse.table("staging.t", KEYED_LAYOUT).merge(rows(("b", 2)))


def test_attach_registers_existing_tables_in_new_catalog(spark, warehouse, rows):
    warehouse.publish("marts.plain", rows(("a", 1)))
    for value in (1, 2):
        warehouse.table("staging.merged", KEYED_LAYOUT).merge(rows(("a", value)))
    Warehouse(spark, warehouse.root, prefix="attached_").attach()
    assert_same_rows(spark.table("attached_marts.plain"), [("a", 1)])
    assert_same_rows(spark.table("attached_staging.merged"), [("a", 2)])


def test_tables_support_non_default_file_systems(spark, rows):
    table = Warehouse(spark, "viewfs://mounted/data/warehouse", "mounted_").table(
        "raw.t", KEYED_LAYOUT
    )
    table.merge(rows(("a", 1), ("b", 1)))
    table.merge(rows(("a", 2)))
    compact(table)
    assert_table_rows(table, ("a", 2), ("b", 1))


def test_publish_does_not_drop_managed_table_with_same_name(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path), prefix="managed_")
    warehouse.create_layers()
    rows(("a", 1)).write.saveAsTable("managed_marts.t")
    with pytest.raises(ValueError, match="managed table"):
        warehouse.publish("marts.t", rows(("b", 2)))
    assert spark.catalog.getTable("managed_marts.t").tableType == "MANAGED"


def test_layer_names_are_unprefixed_by_default(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert (warehouse.database(" marts "), warehouse.table("t").name) == (
        "marts",
        "staging.t",
    )
    with pytest.raises(ValueError, match="not a valid name"):
        warehouse.table("marts.../t")
