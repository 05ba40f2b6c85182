"""Warehouse layout: each layer has one directory and one database containing its tables."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from martworks.files import HadoopFileSystem
from martworks.functions.text import sql_literal
from martworks.scratch import SCRATCH_NAME, new_scratch_path
from martworks.tables import catalog
from martworks.tables.table import Table
from martworks.tables.versions import Layout

LAYERS = ("raw", "staging", "intermediate", "marts")
DEFAULT_LAYER = "staging"

_IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


class Warehouse:
    """A collection of tables, each stored at ``<root>/<layer>/<table>``.

    The directories are the source of truth. The Spark catalog is updated on every commit, and
    ``attach`` repopulates it in a new session. Each database is named after its layer, with an
    optional ``prefix`` to isolate a test warehouse from production.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.absolute(root)
        self.prefix = prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage, avoiding production name clashes."""
        prefix = (
            "" if _can_reuse_layer_names(spark) else f"scratch_{uuid.uuid4().hex[:8]}_"
        )
        return cls(spark, new_scratch_path(spark, "warehouse"), prefix)

    def database(self, layer: str | None = None) -> str:
        """Return the database name for a layer, defaulting to the staging layer."""
        return _validate_identifier(self.prefix + (layer or DEFAULT_LAYER).strip())

    def create_layers(self) -> None:
        """Create each layer's directory and database. Only scratch databases are relocated."""
        for layer in LAYERS:
            database = self.database(layer)
            location = f"{self.root}/{layer}"
            self.files.make_folder(location)
            catalog.create_database(self.spark, database, location)
            if _is_scratch(self.spark, database):
                self.spark.sql(
                    f"ALTER DATABASE {database} SET LOCATION {sql_literal(location)}"
                )

    def table(self, name: str, layout: Layout | None = None) -> Table:
        """Return a handle to ``layer.table``, which need not exist yet."""
        layer, _, table = name.rpartition(".")
        layer = _validate_identifier(layer.strip() or DEFAULT_LAYER)
        table = _validate_identifier(table)
        root = f"{self.root}/{layer}/{table}"
        return Table(self.spark, f"{self.database(layer)}.{table}", root, layout)

    def read(self, name: str) -> DataFrame:
        """Read the current version of ``layer.table``."""
        return self.table(name).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite ``layer.table`` with ``df`` and return the stored rows."""
        table = self.table(name)
        return table.read(table.replace(df))

    def tables(self) -> list[Table]:
        """List all tables with at least one committed version."""
        candidates = (
            self.table(f"{layer}.{name}")
            for layer in filter(_IDENTIFIER.fullmatch, self.files.names(self.root))
            for name in filter(
                _IDENTIFIER.fullmatch, self.files.names(f"{self.root}/{layer}")
            )
        )
        return [table for table in candidates if table.exists()]

    def attach(self) -> None:
        """Register the current version of every table in this session's catalog."""
        for table in self.tables():
            table.register()


def _can_reuse_layer_names(spark: SparkSession) -> bool:
    """Return whether the catalog is in-memory and all existing layer databases are scratch."""
    return spark.conf.get("spark.sql.catalogImplementation") == "in-memory" and all(
        _is_scratch(spark, layer)
        for layer in LAYERS
        if spark.catalog.databaseExists(layer)
    )


def _is_scratch(spark: SparkSession, database: str) -> bool:
    return SCRATCH_NAME in spark.catalog.getDatabase(database).locationUri


def _validate_identifier(identifier: str) -> str:
    if not _IDENTIFIER.fullmatch(identifier):
        raise ValueError(f"{identifier!r} is not a valid name for a layer or table")
    return identifier
