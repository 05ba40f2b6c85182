import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from martworks.operators.combine import create_literal_df
from martworks.session import using
from martworks.sources.raw import SCHEMAS, read_source_stream
from martworks.streaming.flows import FLOWS, deduplicate_new_changes
from martworks.streaming.sinks import build_table_writer
from tests.compare import assert_same_rows
from tests.plans import shuffled_rows

SOURCE_NAME = "raw_order_updates"


@pytest.fixture
def arrivals(spark, tmp_path):
    return read_source_stream(spark, str(tmp_path), SOURCE_NAME)


@pytest.fixture
def deliver(spark, tmp_path):
    def write_changes(*change_ids):
        order = ("a", "x", None, "pending", 1.0, "USD", None)
        rows = [
            (change_id, 1, datetime(2026, 1, 1), *order) for change_id in change_ids
        ]
        batch_dir = tmp_path / "-".join(map(str, change_ids))
        create_literal_df(spark, rows, SCHEMAS[SOURCE_NAME]).coalesce(1).write.parquet(
            str(batch_dir)
        )
        return batch_dir

    return write_changes


def run_available_now(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


def test_micro_batch_replay_after_crash_is_idempotent(arrivals, deliver, warehouse):
    def simulate_crash():
        raise RuntimeError("stopped between the table's commit and Spark's")

    deliver(1, 2)
    with pytest.raises(StreamingQueryException, match="stopped between"):
        run_available_now(
            build_table_writer(
                arrivals, warehouse.table("raw.t"), after_commit=simulate_crash
            )
        )
    deliver(3)
    for _ in range(2):
        run_available_now(build_table_writer(arrivals, warehouse.table("raw.t")))
    assert_same_rows(warehouse.read("raw.t").select("change_id"), [(1,), (2,), (3,)])


def test_stream_fails_when_checkpoint_is_lost(
    arrivals, deliver, warehouse, tmp_path_factory
):
    deliver(1)
    table = warehouse.table("raw.t")
    run_available_now(build_table_writer(arrivals, table))
    empty_checkpoint = str(tmp_path_factory.mktemp("progress"))
    with pytest.raises(StreamingQueryException, match="lost its progress"):
        run_available_now(
            build_table_writer(arrivals, table).option(
                "checkpointLocation", empty_checkpoint
            )
        )
    assert table.read().count() == 1


def test_small_micro_batch_rewrites_only_affected_customers(spark, warehouse, tmp_path):
    def ingest_orders(count):
        orders = [(None, f"C{i}", None, None, 2.0, None, None) for i in range(count)]
        orders_df = create_literal_df(
            spark, [*orders, (None,) * 7], SCHEMAS[flow.source]
        )
        orders_df.coalesce(1).write.parquet(f"{tmp_path}/{count}")
        run_available_now(
            flow.writer(
                read_source_stream(spark, str(tmp_path), flow.source), warehouse
            )
        )

    flow = FLOWS["total_orders"]
    with using(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        ingest_orders(5000)
        ingest_orders(1)
    table = warehouse.table(flow.table)
    latest_part_df = table.scan(table.live().schema, table.live().parts[-1:])
    totals_df = latest_part_df.select("customer_id", "order_count", "total_amount")
    assert_same_rows(totals_df, [("C0", 2, 4.0), (None, 2, None)])
    assert table.read().count() == 5001


def test_drops_late_duplicate_but_ingests_file_with_old_mtime(
    arrivals, deliver, warehouse
):
    flow = FLOWS["check_hourly"]
    deliver(1, 5)
    run_available_now(flow.writer(arrivals, warehouse))
    for file in deliver(1, 3).iterdir():
        os.utime(file, (1, 1))
    run_available_now(flow.writer(arrivals, warehouse))
    assert_same_rows(
        warehouse.read(flow.table).select("changes", "passed"), [(3, True)]
    )


def test_stream_fails_on_file_with_missing_column(
    spark, arrivals, deliver, warehouse, tmp_path
):
    spark.read.parquet(str(deliver(1))).drop("amount").write.parquet(
        f"{tmp_path}/narrow"
    )
    with pytest.raises(StreamingQueryException, match="narrow/.* is declared as"):
        run_available_now(build_table_writer(arrivals, warehouse.table("raw.t")))
    assert warehouse.tables() == []


def test_deduplicating_old_change_does_not_shuffle_history(
    spark, warehouse, as_if_large
):
    table = warehouse.table("staging.changes")
    table.append(spark.range(20_000).toDF("change_id"))
    batch_df = create_literal_df(
        spark, zip([0, 19_999, 20_000, 20_000]), "change_id long"
    )
    new_changes_df = deduplicate_new_changes(batch_df, table)
    assert_same_rows(new_changes_df, [(20_000,)])
    assert shuffled_rows(new_changes_df) < 20
