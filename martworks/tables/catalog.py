"""Register tables in the Spark catalog so they can be queried as ``database.table``.

An unkeyed table with a single directory is registered as an external table, and a rebuild updates
its location. Any other table is a view over external helper tables named ``table__<digest>``, and
each write replaces the view. No managed tables are used, so no statement can delete data.
"""

from __future__ import annotations

import hashlib
import json
import threading
from collections.abc import Sequence

from pyspark.sql import SparkSession

from martworks.functions.text import sql_literal, quote_column_names
from martworks.operators.pruning import bitmap_position_sql
from martworks.session import fits_broadcast, partitions_for_bytes
from martworks.tables.versions import Layout, Part, Version

# Concurrent statements on the same name would race with each other's catalog lookups.
_lock = threading.RLock()


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist."""
    with _lock:
        if not spark.catalog.databaseExists(name):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_literal(location)}"
            )


def last_write_rank(layout: Layout) -> str:
    """Return SQL that ranks each key's rows by ``_age``, with rank 1 for its latest write."""
    return f"rank() OVER (PARTITION BY {quote_column_names(layout.key)} ORDER BY _age)"


def get_stored_format(spark: SparkSession, name: str) -> str | None:
    """Return a table's file format from the catalog, or None for a view."""
    metadata_json = spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    return json.loads(metadata_json).get("provider")


class CatalogEntry:
    """Manages the catalog objects for the table ``name``, stored under ``root``."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark = spark
        self.name = name
        self.root = root
        self._declared: set[str] = set()

    def create_database(self) -> None:
        create_database(
            self.spark, self.name.partition(".")[0], self.root.rpartition("/")[0]
        )

    def helper_name(self, *identifiers: str) -> str:
        """Return a unique helper table name derived from a hash of ``identifiers``."""
        return f"{self.name}__{_digest(*identifiers)}"

    def show(self, version: Version) -> None:
        """Register ``version`` in the catalog under the table's name.

        If the table type and columns are unchanged, this is a single statement and is atomic for
        readers.
        """
        spark, name = self.spark, self.name
        with _lock:
            self.create_database()
            table_type = (
                spark.catalog.getTable(name).tableType
                if spark.catalog.tableExists(name)
                else ""
            )
            location = sql_literal(version.parts[0].folder)
            if version.layout.key or len(version.parts) > 1:
                query = self.query(version)
                self._forget("" if table_type == "VIEW" else table_type)
                spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
            elif table_type == "EXTERNAL" and self._is_declared_like(version):
                spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            else:
                self._forget(table_type)
                spark.sql(
                    f"CREATE TABLE {name} {_table_ddl(version)} LOCATION {location}"
                )

    def query(self, version: Version) -> str:
        """Return the snapshot query for ``version``, registering the helper tables it reads."""
        layout = version.layout
        columns = quote_column_names(version.schema.names)
        base, *deltas = version.parts

        def build_latest_sql(parts: Sequence[Part]) -> str:
            return _latest_rows_sql(
                version, self.relation(version, parts), self._partitions(parts)
            )

        if not (layout.key and deltas):
            rows_sql = f"SELECT {columns} FROM {self.relation(version, version.parts)}"
        elif base.size < sum(part.size for part in deltas):
            # A base this small has too few buckets, and avoiding its shuffle is not worth a join.
            rows_sql = build_latest_sql(version.parts)
        elif self._join_would_shuffle_large_base(version):
            rows_sql = self._sparing_untouched_rows(version)
        else:
            eq_op = "=" if layout.can_bucket else "<=>"
            join_condition = " AND ".join(
                f"stored.`{c}` {eq_op} written.`{c}`" for c in layout.key
            )
            # If each bucket's delta keys fit in one task, a hash join avoids sorting the base.
            hint = (
                "/*+ SHUFFLE_HASH(written) */"
                if self._fit_buckets(base, deltas)
                else ""
            )
            rows_sql = f"""
                SELECT {hint} {columns} FROM {self.relation(version, [base])} AS stored
                ANTI JOIN {self.relation(version, deltas)} AS written ON {join_condition}
                UNION ALL {build_latest_sql(deltas)}
            """
        return f"SELECT * FROM ({rows_sql}) WHERE {layout.is_live}"

    def relation(self, version: Version, parts: Sequence[Part]) -> str:
        """Return a subquery over all rows of ``parts``, adding ``_age`` (1 for the newest part)."""
        if len(parts) == 1 and parts[0].buckets:
            return f"(SELECT *, 1 AS _age FROM {self._bucketed(version, parts[0])})"
        part_ids = ", ".join(
            sql_literal(_digest(part.folder)) for part in reversed(parts)
        )
        return f"""(
            SELECT {quote_column_names(version.schema.names)}, array_position(array({part_ids}), _part) AS _age
            FROM {self._partitioned(version, parts)} WHERE _part IN ({part_ids})
        )"""

    def _partitions(self, parts: Sequence[Part]) -> int | None:
        return partitions_for_bytes(self.spark, sum(part.size for part in parts))

    def _fit_buckets(self, base: Part, deltas: Sequence[Part]) -> bool:
        """Return whether ``base`` is large and has a bucket for each task that ``deltas`` need."""
        return bool(self._partitions([base])) and base.buckets >= (
            self._partitions(deltas) or 1
        )

    def _join_would_shuffle_large_base(self, version: Version) -> bool:
        base, *deltas = version.parts
        if base.buckets or not self._partitions([base]):
            return False
        keys_sql = f"SELECT {quote_column_names(version.layout.key)} FROM {self.relation(version, deltas)}"
        return not fits_broadcast(self.spark.sql(keys_sql))

    def _sparing_untouched_rows(self, version: Version) -> str:
        """Return SQL for all rows, shuffling only the base rows that a delta may have superseded.

        A bitmap of the delta keys identifies those rows. It uses only the first key column, whose
        lower cardinality keeps the bitmap sparser. False positives are harmless: they neither
        supersede nor are superseded by another row.
        """
        base, *deltas = version.parts
        columns = quote_column_names(version.schema.names)
        deltas_sql = self.relation(version, deltas)
        base_columns = f"{columns}, {len(version.parts)} AS _age"
        base_sql = f"(SELECT {base_columns} FROM {self.relation(version, [base])})"
        word, bit = bitmap_position_sql(version.layout.key[:1])

        def build_bitmap_join(join_type: str) -> str:
            return f"""
                SELECT /*+ BROADCAST(bitmap) */ * FROM {base_sql} AS stored {join_type} JOIN
                (SELECT {word} AS _word, bit_or({bit}) AS _bits FROM {deltas_sql} GROUP BY {word})
                AS bitmap ON {word} = _word AND ({bit} & _bits) != 0
            """

        candidates_sql = f"({build_bitmap_join('SEMI')} UNION ALL {deltas_sql})"
        return f"""
            SELECT {columns} FROM ({build_bitmap_join("ANTI")})
            UNION ALL {_latest_rows_sql(version, candidates_sql, self._partitions(version.parts))}
        """

    def _bucketed(self, version: Version, part: Part) -> str:
        """Register a helper table that exposes a part's bucketing to Spark; return its name."""
        helper_table = self.helper_name(part.folder)
        with _lock:
            if not self.spark.catalog.tableExists(helper_table):
                self.create_database()
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {helper_table} {_table_ddl(version)} "
                    f"CLUSTERED BY ({quote_column_names(version.layout.key)}) INTO {part.buckets} BUCKETS "
                    f"LOCATION {sql_literal(part.folder)}"
                )
        return helper_table

    def _partitioned(self, version: Version, parts: Sequence[Part]) -> str:
        """Register a helper table with one partition per part; return its name."""
        helper_table = self.helper_name(self.root, _table_ddl(version))
        with _lock:
            if new_folders := [
                part.folder for part in parts if part.folder not in self._declared
            ]:
                self.create_database()
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {helper_table} {_table_ddl(version)} "
                    f"PARTITIONED BY (_part string) LOCATION {sql_literal(f'{self.root}/data')}"
                )
                partition_specs = " ".join(
                    f"PARTITION (_part = '{_digest(folder)}') LOCATION {sql_literal(folder)}"
                    for folder in new_folders
                )
                self.spark.sql(
                    f"ALTER TABLE {helper_table} ADD IF NOT EXISTS {partition_specs}"
                )
                self._declared.update(new_folders)
        return helper_table

    def _is_declared_like(self, version: Version) -> bool:
        catalog_columns = self.spark.sql(f"DESCRIBE TABLE {self.name}").collect()
        expected_columns = [
            (column.name, column.dataType.simpleString()) for column in version.schema
        ]
        schema_matches = [
            (row.col_name, row.data_type) for row in catalog_columns
        ] == expected_columns
        return (
            schema_matches
            and get_stored_format(self.spark, self.name) == version.layout.file_format
        )

    def _forget(self, table_type: str) -> None:
        if table_type == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {self.name}")
        elif table_type == "VIEW":
            self.spark.sql(f"DROP VIEW {self.name}")
        elif table_type:
            raise ValueError(
                f"{self.name} is a managed table; replacing it would delete its data"
            )


def _latest_rows_sql(
    version: Version, subquery: str, num_partitions: int | None
) -> str:
    """Return SQL that selects the rows of each key's latest write in ``subquery``."""
    if num_partitions:
        hint = f"/*+ REPARTITION({num_partitions}, {quote_column_names(version.layout.key)}) */"
        subquery = f"(SELECT {hint} * FROM {subquery})"
    ranked_sql = f"*, {last_write_rank(version.layout)} AS _rank FROM {subquery}"
    return f"SELECT {quote_column_names(version.schema.names)} FROM (SELECT {ranked_sql}) WHERE _rank = 1"


def _table_ddl(version: Version) -> str:
    return f"({version.schema.toDDL()}) USING {version.layout.file_format}"


def _digest(*values: str) -> str:
    return hashlib.sha256("\n".join(values).encode()).hexdigest()[:16]
