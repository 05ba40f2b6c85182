"""Spark session setup, partition sizing and concurrent execution of independent actions."""

from __future__ import annotations

import contextlib
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from typing import Any, TypeVar
from zoneinfo import ZoneInfo

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

WAREHOUSE_TIME_ZONE = "Asia/Ho_Chi_Minh"
MAX_CONCURRENT_ACTIONS = 8

# Target on-disk bytes per sort task. The data is roughly 20 times larger in memory.
TASK_BYTES_SETTING = "spark.martworks.taskBytes"
DEFAULT_TASK_BYTES = 8 * 1024 * 1024
# Inputs that need at most this many tasks use the session's shuffle settings.
SMALL_INPUT_TASKS = 8

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": WAREHOUSE_TIME_ZONE,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join to avoid sorting when every build-side partition fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    # Merges and streams run the same few plans repeatedly. These settings speed up plan
    # construction and allow generated code to be reused.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "martworks",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the warehouse's defaults; ``settings`` override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextlib.contextmanager
def using(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit even after an error."""
    with contextlib.ExitStack() as stack:
        for key, value in settings.items():
            previous_value = spark.conf.get(key, None)
            spark.conf.set(key, value)
            if previous_value is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
        yield


def local_time() -> datetime:
    """Return the current time in the warehouse time zone as a naive datetime."""
    return datetime.now(ZoneInfo(WAREHOUSE_TIME_ZONE)).replace(tzinfo=None)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, as shown by ``explain("cost")``."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def partitions_for_bytes(spark: SparkSession, file_bytes: int) -> int | None:
    """Return the partition count to sort ``file_bytes`` in memory, or None for small inputs."""
    num_tasks = math.ceil(
        file_bytes / int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    )
    return (
        max(num_tasks, shuffle_partitions(spark))
        if num_tasks > SMALL_INPUT_TASKS
        else None
    )


def partitions_for(df: DataFrame) -> int | None:
    """Apply ``partitions_for_bytes`` to the total input size of ``df``, ignoring unknown sizes.

    The estimate for ``df`` itself is unsuitable: Spark sizes a join as the product of its inputs.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return partitions_for_bytes(
        spark, sum(size for size in sizes if size != unknown_size)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def map_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool so that their Spark jobs run concurrently.

    Results are returned in input order. Worker threads inherit job groups and tags.
    """
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order."""
    return map_in_parallel(spark, lambda action: action(), actions)
