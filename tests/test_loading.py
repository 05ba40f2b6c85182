"""File ingestion loads each file exactly once and rejects files with missing columns."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from martworks.files import HadoopFileSystem
from martworks.jobs import exports, loads, merges, runs
from martworks.sources.raw import source_path
from tests import made_up


@pytest.fixture
def inbox(tmp_path):
    landing_dir = tmp_path / "an inbox"
    landing_dir.mkdir()
    return made_up.write_sources(landing_dir, {})


@pytest.fixture
def deliver(odd_dir, inbox):
    """Return a function that writes a Parquet file of synthetic rows to a source directory."""

    def write_source_file(
        source: str, file_name: str, row_count: int, drop_columns: tuple[str, ...] = ()
    ) -> None:
        source_dir = source_path(inbox, source)
        if os.path.isfile(source_dir):
            os.remove(source_dir)
            os.mkdir(source_dir)
        arrow_table = pq.read_table(source_path(odd_dir, source))[
            :row_count
        ].drop_columns(list(drop_columns))
        pq.write_table(arrow_table, f"{source_dir}/{file_name}.parquet")

    return write_source_file


def test_new_source_files_are_loaded_exactly_once(spark, inbox, deliver, warehouse):
    def load_and_count_rows() -> int:
        inventory_df = loads.load_raw_layer(spark, inbox, warehouse)
        return inventory_df.filter("table_name = 'raw.raw_orders'").first().row_count

    deliver("raw_orders", "first", 100)
    assert load_and_count_rows() == 100
    deliver("raw_orders", "second [100%] in time", 1)
    deliver("raw_orders", "third", 42)
    assert [load_and_count_rows(), load_and_count_rows()] == [143, 143]
    deliver("raw_orders", "first", 99)
    with pytest.raises(
        ValueError, match="first.parquet has changed since it was loaded"
    ):
        load_and_count_rows()


def test_source_file_with_missing_column_is_rejected(spark, inbox, deliver, warehouse):
    for name in "abc":
        deliver("raw_orders", name, 50, ("amount",) if name == "b" else ())
    with pytest.raises(ValueError, match="b.parquet is declared as"):
        loads.load_raw_layer(spark, inbox, warehouse)
    assert warehouse.read("raw.raw_orders").isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        loads.append_order_deliveries,
        merges.merge_order_updates,
        runs.run_incremental_orders,
    ],
)
def test_feed_file_with_missing_column_is_rejected_before_any_write(
    spark, inbox, deliver, warehouse, job
):
    deliver("raw_order_updates", "a", 50)
    deliver("raw_order_updates", "b", 50, ("amount",))
    with pytest.raises(ValueError, match="b.parquet is declared as"):
        job(spark, inbox, warehouse)
    assert warehouse.tables() == []


@pytest.mark.parametrize(
    "job", [loads.append_order_deliveries, merges.merge_order_updates]
)
def test_duplicate_delivery_is_skipped_but_delivery_with_added_rows_is_rejected(
    spark, inbox, deliver, warehouse, job
):
    deliver("raw_order_updates", "first", 20)
    initial_count = job(spark, inbox, warehouse).count()
    deliver("raw_order_updates", "sent again", 20)
    assert job(spark, inbox, warehouse).count() == initial_count
    deliver("raw_order_updates", "late", 60)
    with pytest.raises(ValueError, match=r"raw_order_updates/\d+ has grown"):
        job(spark, inbox, warehouse)


def test_interrupted_export_resumes_with_same_timestamp(
    spark, odd_dir, tmp_path, monkeypatch
):
    def fail_on_second_extract(fs, source, target, original_move=HadoopFileSystem.move):
        if "/customer_orders_2026" in target:
            raise OSError("stopped")
        original_move(fs, source, target)

    export_options = {"stamp": datetime(2026, 1, 1), "outbound_dir": str(tmp_path)}
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(HadoopFileSystem, "move", fail_on_second_extract)
        exports.export_marts_to_csv(spark, odd_dir, **export_options)
    exported_files = set(tmp_path.glob("*.csv/*.csv"))
    assert {path.parent.name for path in exported_files} == {
        "orders_20260101_000000.csv"
    }
    assert exports.export_marts_to_csv(spark, odd_dir, **export_options).count() == 2
    assert exported_files < set(tmp_path.glob("*.csv/*.csv"))
