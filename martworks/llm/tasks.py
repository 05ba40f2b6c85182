"""Apply Python functions to DataFrame rows in size-bounded chunks, without a shuffle."""

from __future__ import annotations

import operator
import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Arrow batches are processed in chunks of at most this size, unless a single row exceeds it.
MAX_BATCH_BYTES = 2 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def batch_udf(
    function: Callable[[list], Sequence], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes a list and returns one result per value.

    Results are streamed back chunk by chunk, so they can be much larger than the input.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for (chunk,) in _split_batch([batch]):
                yield pa.array(function(chunk.to_pylist()), arrow_type)

    return _make_arrow_udf(apply, spark_type)


def row_udf(function: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF from a per-row function. Such UDFs share one worker within a query."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for chunk in _split_batch(columns):
            values = (column.to_pylist() for column in chunk)
            results.append(pa.array(list(map(function, *values)), arrow_type))
        return pa.concat_arrays(results)

    return _make_arrow_udf(apply, spark_type)


def _make_arrow_udf(function: Callable, spark_type: DataType) -> Callable[..., Column]:
    """Create the UDF and lower the session's Arrow batch size unless it is explicitly configured.

    Several copies of each batch are held off-heap, and the default batch size is 64 MB.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, 7 * MAX_BATCH_BYTES // 8)
    return arrow_udf(function, spark_type)


def _split_batch(columns: Sequence[pa.Array]) -> Iterator[Sequence[pa.Array]]:
    midpoint = len(columns[0]) // 2
    if midpoint and sum(column.nbytes for column in columns) > MAX_BATCH_BYTES:
        yield from _split_batch([column[:midpoint] for column in columns])
        yield from _split_batch([column[midpoint:] for column in columns])
    elif len(columns[0]):
        yield columns


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names.

    Uses a generator so that a later filter on a field cannot make Spark evaluate the struct twice.
    """
    fields = inline(array(struct))
    passthrough_cols = df.drop(*df.select(fields).columns).columns
    return df.select(
        *(f"`{name.replace('`', '``')}`" for name in passthrough_cols), fields
    )


def as_text(column: Column | str) -> Column:
    """Sanitize text for decoding in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def as_bytes(column: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def broadcast_per_worker(spark: SparkSession, factory: Callable[[], Any]) -> Broadcast:
    """Create a broadcast whose value is built once per Python worker and reused across tasks."""
    pickled_factory = _CallOnUnpickle(pickle.loads, cloudpickle.dumps(factory))
    return spark.sparkContext.broadcast(_CallOnUnpickle(operator.call, pickled_factory))


class _CallOnUnpickle:
    """Evaluates to ``function(argument)`` when unpickled."""

    def __init__(self, function: Callable, argument: Any):
        self._call = function, (argument,)

    def __reduce__(self) -> tuple:
        return self._call
