"""Write a stream to a table with exactly-once semantics across failures and restarts."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from martworks.sources.raw import FILE_COLUMN, validate_file_columns
from martworks.tables.compaction import compact_if_due
from martworks.tables.table import Table

QUERY_ID_PROPERTY = "sql.streaming.queryId"


def build_table_writer(
    stream: DataFrame,
    table: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    after_commit: Callable[[], None] = lambda: None,
) -> DataStreamWriter:
    """Return a writer that merges each transformed micro-batch, or appends if there is no key.

    If the table's key is unique, ``transform`` must return at most one row per key. A source file
    missing a declared column fails the stream before any of its micro-batch is written.

    Spark checkpoints to the table's directory, and the table records the batch ID in the same
    commit as the data. If the job stops between the commit and the checkpoint, Spark replays the
    batch and the write is skipped. ``after_commit`` still runs on replay, so it must be idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = table.spark.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)
        progress = {"query_id": query_id, "increment": batch_id}
        if not _is_batch_committed(table, progress):
            if FILE_COLUMN in batch_df.columns:
                validate_file_columns(batch_df)
            merge_or_append = table.merge if table.layout.key else table.append
            merge_or_append(
                table.write_addition(transform(batch_df.drop(FILE_COLUMN))),
                notes={"stream": progress},
            )
        after_commit()
        compact_if_due(table)

    writer = stream.writeStream.option("checkpointLocation", f"{table.root}/_stream")
    return writer.foreachBatch(write_batch)


def _is_batch_committed(table: Table, progress: dict[str, Any]) -> bool:
    last_committed = table.note("stream")
    if last_committed is None:
        return False
    if last_committed["query_id"] != progress["query_id"]:
        raise RuntimeError(
            f"the stream that wrote {table.name} has lost its progress; "
            "going on would take its files a second time"
        )
    return progress["increment"] <= last_committed["increment"]
