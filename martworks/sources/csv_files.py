"""Read and write CSV extracts that round-trip losslessly.

The dialect is RFC 4180 in UTF-8 with LF line endings. Nulls are unquoted empty fields and empty
strings are quoted empty fields, as in PostgreSQL's ``COPY``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructType

from martworks.functions.text import quote_column_names

# Multiline CSV files are not splittable across tasks, so keep them small.
MAX_RECORDS_PER_FILE = 2_000_000
TARGET_FILE_BYTES = 64 * 1024 * 1024
# Assumed serialized size of a number, date or timestamp.
NON_STRING_VALUE_BYTES = 24

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files, each with a header. Never overwrites.

    An initial scan of the string columns estimates how many records fit the target file size.
    """
    max_records = min(
        MAX_RECORDS_PER_FILE, max(1, int(TARGET_FILE_BYTES / _mean_record_bytes(df)))
    )
    df.write.options(**_DIALECT, maxRecordsPerFile=max_records).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV extract with ``schema``, failing on a header mismatch or malformed record."""
    # Spark parses nullValue as null even when it is quoted. Use a random sentinel so that
    # only unquoted empty fields become null.
    options = {"multiLine": True, "mode": "FAILFAST", "enforceSchema": False}
    reader = spark.read.schema(schema).options(
        **_DIALECT, **options, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path)


def _mean_record_bytes(df: DataFrame) -> float:
    """Estimate the mean record size in bytes, including delimiters and the line ending."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    mean_lengths = [
        expr(f"zeroifnull(avg(zeroifnull(octet_length({quote_column_names([c])}))))")
        for c in string_cols
    ]
    string_bytes = sum(df.agg(*mean_lengths).first()) if string_cols else 0
    return (
        string_bytes
        + NON_STRING_VALUE_BYTES * (len(df.columns) - len(string_cols))
        + len(df.columns)
    )
