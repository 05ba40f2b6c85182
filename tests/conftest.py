"""Shared fixtures: a single Spark session and the source data directories for job tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from martworks.session import build_session, using
from martworks.tables.warehouse import Warehouse
from tests import made_up
from tests.settings import LARGE_TABLE_SETTINGS, SMALL_TASK_SETTINGS

# The tests run many tiny queries, so the JVM's C1 JIT compiler is sufficient.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        master="local[4]",
        settings={
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "managed"),
            # Mount viewfs://mounted/data to provide a non-local file system for tests.
            "spark.hadoop.fs.viewfs.mounttable.mounted.link./data": base_dir.as_uri(),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small tables: shuffle joins, salting and slicing."""
    with using(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture
def in_small_tasks(spark: SparkSession, as_if_large: None) -> Iterator[None]:
    """Extend ``as_if_large`` so small tables exceed the session's shuffle partition count."""
    with using(spark, SMALL_TASK_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_sources(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_sources()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_sources(tmp_path_factory.mktemp("empty"), {})
