"""Schemas, readers and schema validation for the source tables."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    format_string,
    unix_millis,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from martworks.session import map_in_parallel

# Column holding the source file path of each streamed row.
FILE_COLUMN = "_file"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDERS_SCHEMA = _build_schema(
    order_id=StringType(),
    customer_id=StringType(),
    order_date=DateType(),
    status=StringType(),
    amount=DoubleType(),
    currency=StringType(),
    updated_at=TimestampNTZType(),
)
CUSTOMERS_SCHEMA = _build_schema(
    customer_id=StringType(),
    customer_name=StringType(),
    email=StringType(),
    region=StringType(),
    created_at=TimestampNTZType(),
    updated_at=TimestampNTZType(),
)
SALES_SCHEMA = _build_schema(
    sale_id=StringType(),
    product_id=StringType(),
    customer_id=StringType(),
    sale_date=DateType(),
    quantity=IntegerType(),
    unit_price=DoubleType(),
    total_amount=DoubleType(),
    region=StringType(),
    updated_at=TimestampNTZType(),
)
RUN_RESULTS_SCHEMA = _build_schema(
    run_id=LongType(),
    model_name=StringType(),
    command=StringType(),
    started_at=TimestampNTZType(),
    succeeded=BooleanType(),
    runner_error=StringType(),
    results_json=StringType(),
)
# Change feed metadata columns, which precede the payload columns.
ENVELOPE_SCHEMA = _build_schema(
    change_id=LongType(), batch_no=IntegerType(), received_at=TimestampNTZType()
)

SCHEMAS = {
    "raw_orders": ORDERS_SCHEMA,
    "raw_customers": CUSTOMERS_SCHEMA,
    "raw_sales": SALES_SCHEMA,
    "raw_order_updates": StructType(ENVELOPE_SCHEMA.fields + ORDERS_SCHEMA.fields),
    "raw_customer_updates": StructType(
        ENVELOPE_SCHEMA.fields + CUSTOMERS_SCHEMA.fields
    ),
    "raw_order_changelog": StructType(
        [
            *ENVELOPE_SCHEMA.fields,
            *ORDERS_SCHEMA.fields,
            StructField("is_deleted", BooleanType()),
        ]
    ),
    "run_results": RUN_RESULTS_SCHEMA,
}
# Intended primary key of each raw table.
RAW_KEYS = {
    "raw_orders": "order_id",
    "raw_customers": "customer_id",
    "raw_sales": "sale_id",
}

# The documented order statuses.
ORDER_STATUSES = ("pending", "completed", "cancelled")


def source_path(data_dir: str, name: str) -> str:
    """Return ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def list_source_files(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """Map each source file path to a string with its size and modification time."""
    files_df = spark.read.format("binaryFile").load(source_path(data_dir, name))
    file_status = format_string(
        "%d bytes at %d", "length", unix_millis("modificationTime")
    )
    return dict(sorted(files_df.select("path", file_status).collect()))


def source_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a hash that changes when any source file is added, removed, moved or rewritten."""
    return hashlib.sha256(
        repr(list_source_files(spark, data_dir, name)).encode()
    ).hexdigest()


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(source_path(data_dir, name))


def read_source_stream(
    spark: SparkSession,
    landing_dir: str,
    name: str,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a source's Parquet files as they arrive anywhere under ``landing_dir``.

    Adds ``FILE_COLUMN`` so that the sink can validate the files in each micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    # By default Spark ignores files over a week older than the newest, such as a late backfill.
    reader = reader.option("maxFileAge", "36500d")
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return _with_file_path(reader.parquet(landing_dir))


def read_verified_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source after validating each of its files against the declared schema."""
    return read_verified_files(spark, [source_path(data_dir, name)], name)


def read_verified_files(
    spark: SparkSession, paths: Sequence[str], name: str
) -> DataFrame:
    """Read files or directories of the source ``name`` after validating each file's schema."""
    merged_df = spark.read.option("mergeSchema", True).parquet(*paths)
    validate_schema(merged_df.schema, SCHEMAS[name], name)
    df = spark.read.schema(SCHEMAS[name]).parquet(*paths)
    if len(merged_df.inputFiles()) > 1:
        validate_file_columns(_with_file_path(df))
    return df


def validate_file_columns(df: DataFrame) -> None:
    """Raise if a file listed in ``FILE_COLUMN`` is missing any of the data columns.

    With an explicit schema, Spark reads a missing column as all nulls, so only files with an
    all-null column need to be inspected individually.
    """
    spark = df.sparkSession
    expected_schema = df.drop(FILE_COLUMN).schema
    min_non_null_count = array_min(array(*map(count, expected_schema.names))).alias(
        "values"
    )
    suspect_files_df = (
        df.groupBy(FILE_COLUMN).agg(min_non_null_count).filter(col("values") == 0)
    )

    def validate_file(path: str) -> None:
        validate_schema(
            spark.read.parquet(literal_path(path)).schema, expected_schema, path
        )

    map_in_parallel(
        spark, validate_file, (unquote(uri) for uri, _ in suspect_files_df.collect())
    )


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark reads the path literally."""
    return "".join(f"\\{char}" if char in "{}[]*?\\" else char for char in path)


def _with_file_path(df: DataFrame) -> DataFrame:
    return df.withColumn(FILE_COLUMN, col("_metadata.file_path"))


def column_types(schema: StructType) -> list[tuple[str, str]]:
    """Each column's name and type; timestamps with and without a zone are both ``timestamp``."""
    return [
        (field.name, field.dataType.simpleString().removesuffix("_ntz"))
        for field in schema
    ]


def validate_schema(actual: StructType, expected: StructType, name: str) -> None:
    """Raise unless ``actual`` matches ``expected`` in column names, types and order."""
    if column_types(actual) != column_types(expected):
        raise ValueError(
            f"{name} is declared as {expected.simpleString()} but is {actual.simpleString()}"
        )
