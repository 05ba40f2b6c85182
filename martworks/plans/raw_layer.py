"""Initialize the raw layer and append data to it."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql.functions import col

from martworks.operators.combine import create_literal_df
from martworks.sources import raw
from martworks.sources.deliveries import Feed
from martworks.tables.table import Table
from martworks.tables.versions import Draft, Version
from martworks.tables.warehouse import Warehouse


def initialize_warehouse(warehouse: Warehouse) -> dict[str, Table]:
    """Create the layer databases and empty raw tables if they do not already exist."""
    warehouse.create_layers()
    tables = {name: warehouse.table(f"raw.{name}") for name in raw.RAW_KEYS}
    for name, table in tables.items():
        table.create(raw.SCHEMAS[name])
    return tables


def append_source(table: Table, data_dir: str, source_name: str) -> None:
    """Append the source files that have not been loaded yet, in a single commit.

    Nothing is written if a new file has undeclared columns or a previously loaded file has changed.
    """
    files = raw.list_source_files(table.spark, data_dir, source_name)
    load_ids = {path: f"{fingerprint} in {path}" for path, fingerprint in files.items()}
    loaded_ids = table.loads()
    new_files = {
        path: load_id for path, load_id in load_ids.items() if load_id not in loaded_ids
    }
    if changed_paths := new_files.keys() & {
        load_id.partition(" in ")[2] for load_id in loaded_ids
    }:
        raise ValueError(
            f"{min(changed_paths)} has changed since it was loaded into {table.name}"
        )
    if new_files:
        df = raw.read_verified_files(
            table.spark, list(map(raw.literal_path, new_files)), source_name
        )
        table.append(df, list(new_files.values()))


def insert_rows(table: Table, rows: Iterable[Sequence]) -> Version:
    """Append a few literal rows, such as seed data, using the table's schema."""
    return table.append(create_literal_df(table.spark, rows, table.live().schema))


def write_delivery_drafts(table: Table, feed: Feed) -> list[Draft]:
    """Write each delivery's records as a draft, unchanged except for dropping the envelope columns."""
    records_df = feed.rows.withColumn("_batch_no", col("batch_no")).drop(
        *raw.ENVELOPE_SCHEMA.names
    )
    return table.write_drafts(records_df, "_batch_no", feed.batch_numbers)


def append_deliveries(table: Table, feed: Feed) -> None:
    """Append pending deliveries in order, one commit per delivery.

    Nothing is written if the feed's record schema differs from the table's, or if a delivery has
    grown since it was loaded.
    """
    pending = feed.pending(table.loads())
    if version := table.current():
        raw.validate_schema(
            feed.rows.drop(*raw.ENVELOPE_SCHEMA.names).schema,
            version.schema,
            table.name,
        )
    with table.registering_once():
        for delivery, draft in zip(
            pending.deliveries, write_delivery_drafts(table, pending)
        ):
            table.append(draft, delivery.loads, {"batch_no": delivery.batch_no})
