"""Scratch storage for intermediate results, in a directory shared by all executors."""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from martworks.files import NO_SUCCESS_MARKER_OPTIONS, HadoopFileSystem
from martworks.session import fits_broadcast

# Each process writes to its own subdirectory of the checkpoint directory.
SCRATCH_NAME = f"martworks-{uuid.uuid4().hex}"
_scratch_dirs: dict[str, HadoopFileSystem] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets the temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory, which is deleted on process exit."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/{SCRATCH_NAME}"
    if scratch_dir not in _scratch_dirs:
        _scratch_dirs[scratch_dir] = HadoopFileSystem(spark, scratch_dir)
    return f"{scratch_dir}/{prefix}-{uuid.uuid4().hex}"


@atexit.register
def _remove_scratch_dirs() -> None:
    # Best effort: the directories cannot be deleted if the JVM has already exited.
    with contextlib.suppress(Py4JError, OSError):
        for scratch_dir, fs in _scratch_dirs.items():
            fs.remove(scratch_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the scratch directory as Parquet and read it back.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, the result
    supports column pruning and has accurate size statistics for join planning.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a join input that Spark estimates, possibly wrongly, is too big to broadcast."""
    return df if fits_broadcast(df) else materialize(df)


@contextlib.contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete this process's scratch directory, and all results in it, when the context exits."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/{SCRATCH_NAME}"
    try:
        yield
    finally:
        HadoopFileSystem(spark, scratch_dir).remove(scratch_dir)
