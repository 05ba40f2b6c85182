"""Helpers for inspecting Spark query plans and execution metrics."""

from __future__ import annotations

import contextlib
import re
from collections.abc import Callable, Iterator
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from martworks.session import using

# Matches Cartesian products, nested loop joins, Python UDFs and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Cartesian|NestedLoop|Python|Sort \[.*\n.*Exchange SinglePartition"
)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


@contextlib.contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Yield a list that records every DataFrame written inside the context."""
    written_dfs: list[DataFrame] = []

    def wrap_write(write: Callable) -> Callable:
        def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
            written_dfs.append(writer._df)
            write(writer, *args, **kwargs)

        return record_and_write

    method_names = ("save", "saveAsTable", "parquet", "csv")
    methods = {
        name: wrap_write(getattr(DataFrameWriter, name)) for name in method_names
    }
    with mock.patch.multiple(DataFrameWriter, **methods):
        yield written_dfs


def shuffled_rows(rows: DataFrame) -> int:
    """Execute ``rows`` and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        record_count = metric.get().value() if metric.isDefined() else 0
        return record_count + sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    with using(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = rows.select("*")
        replanned_df.collect()
    return count_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())


def largest_task_share(rows: DataFrame) -> float:
    """Return the fraction of output rows in the largest partition of the final stage."""
    with using(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = (
            rows.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
        )
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)
