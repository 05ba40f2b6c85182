"""A versioned, file-based table with snapshot isolation for readers.

Spark first stages data as a *draft* in a new directory that is invisible to readers. A small
manifest in ``_versions`` then commits the next version's list of directories. Nothing is
overwritten or deleted, so earlier versions stay readable. Only one writer at a time is supported.
"""

from __future__ import annotations

import contextlib
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from martworks.files import NO_SUCCESS_MARKER_OPTIONS, HadoopFileSystem
from martworks.operators.checks import require_sound_keys
from martworks.operators.pruning import prefilter_by_keys
from martworks.scratch import materialize
from martworks.session import (
    estimated_bytes,
    fits_broadcast,
    partitions_for,
    partitions_for_bytes,
    shuffle_partitions,
    using,
)
from martworks.tables.catalog import CatalogEntry, last_write_rank
from martworks.tables.versions import Draft, Layout, Part, Version

log = logging.getLogger(__name__)

MIN_BUCKET_BYTES = 512 * 1024
# Maximum number of merges whose changes are computed in one pass. A task keeps a file open for each.
MERGES_PER_PASS = 8


class TableNotFoundError(LookupError):
    """The table, or the requested version of it, has not been committed."""


class Table:
    """A versioned table named ``database.table`` and stored under ``root``.

    ``layout`` defaults to the stored layout.

    Commit methods accept a DataFrame or a draft. A DataFrame is validated against the unique key
    before an append or merge; a draft must be validated by the code that wrote it.

    ``loads`` identifies the source deliveries or files. Both ``loads`` and the ``notes`` metadata
    are committed atomically with the rows. A write is skipped if all its loads are already
    committed.
    """

    def __init__(
        self, spark: SparkSession, name: str, root: str, layout: Layout | None = None
    ):
        self.spark = spark
        self.name = name
        self.root = root
        self.files = HadoopFileSystem(spark, root)
        self._catalog = CatalogEntry(spark, name, root)
        self._last_seen: Version | None = None
        self._loads: set[str] = set()
        self._loads_read_to = 0
        self._registers_commits = True
        # Parts pending merge, and a cache of the rows they may replace, keyed by base part.
        self._expected: list[Part] = []
        self._at_stake: dict[Part, DataFrame] = {}
        # Refresh results precomputed for the pending parts, per downstream table.
        self.prepared: dict[tuple, list[tuple[Part, Any]]] = {}
        if layout is None:
            layout = head.layout if (head := self.current()) else Layout()
        self.layout = layout

    def current(self) -> Version | None:
        """Return the current version, or None if there is none. Lookup errors propagate."""
        # Version numbers are contiguous, so exponential search handles long histories in few lookups.
        number = self._last_seen.number if self._last_seen else 0
        step = 1
        while step:
            if self.files.exists(self._record_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        self._last_seen = head = self.version(number) if number else None
        return head

    def live(self) -> Version:
        """Return the current version, raising ``TableNotFoundError`` if there is none."""
        if head := self.current():
            return head
        raise TableNotFoundError(f"{self.name} has not been built")

    def version(self, number: int) -> Version:
        """Return the version with the given number. Numbering starts at 1."""
        if (cached := self._last_seen) and cached.number == number:
            return cached
        if not self.files.exists(self._record_path(number)):
            raise TableNotFoundError(f"{self.name} has no version {number}")
        return Version.from_json(self.files.read_text(self._record_path(number)))

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [self.version(number) for number in range(1, self.live().number + 1)]

    def exists(self) -> bool:
        return self.current() is not None

    def loads(self) -> set[str]:
        """Return every delivery or file ingested since the table was last replaced."""
        head = self.current()
        for number in range(self._loads_read_to + 1, head.number + 1 if head else 0):
            version = self.version(number)
            if version.operation == "replace":
                self._loads = set()
            self._loads.update(version.loads)
            self._loads_read_to = number
        return self._loads

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value from the current version's ``notes``, or ``default``."""
        head = self.current()
        return head.notes.get(name, default) if head else default

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of ``version`` (default: current), unaffected by later commits."""
        version = version or self.live()
        if version.layout.key:
            return self.spark.sql(self._catalog.query(version))
        return self.scan(version.schema, version.parts)

    def look_up(
        self,
        keys_df: DataFrame,
        version: Version | None = None,
        by_bucket: bool = False,
    ) -> DataFrame:
        """Return the rows matching ``keys_df``, possibly with a few false positives.

        The rest of the table is not shuffled. Use ``by_bucket`` for large key sets with no hot
        keys. If the version is a single part with enough buckets, the keys are then shuffled to
        their buckets and nothing is broadcast.
        """
        version = version or self.live()
        layout, (base, *deltas) = version.layout, version.parts
        if by_bucket and not deltas:
            keys_df = keys_df.select(*layout.key)
            if base.buckets >= (partitions_for(keys_df) or 1) and not fits_broadcast(
                keys_df
            ):
                return self.read(version).join(
                    keys_df.hint("shuffle_hash"), list(layout.key), "semi"
                )
        history_df = self.spark.sql(self._catalog.relation(version, version.parts))
        return _live_rows_for_keys(history_df, keys_df, layout)

    def look_up_replaced(self, parts: Sequence[Part], version: Version) -> DataFrame:
        """Look up the rows of ``version`` for the keys in ``parts``, which were written after it."""
        schema, layout, (base, *deltas) = version.schema, version.layout, version.parts
        keys_df = self.scan(schema, parts)
        if not (
            set(parts) < set(self._expected)
            and partitions_for_bytes(self.spark, base.size)
        ):
            return self.look_up(keys_df, version, by_bucket=bool(self._expected))
        if base not in self._at_stake:
            base_df = self.scan(schema, [base])
            pending_df = self.scan(schema, self._expected)
            self._at_stake[base] = materialize(
                prefilter_by_keys(base_df, pending_df, layout.key)
            )
        history_df = self._at_stake[base].selectExpr(
            "*", f"{len(version.parts)} AS _age"
        )
        if deltas:
            history_df = history_df.unionByName(
                self.spark.sql(self._catalog.relation(version, deltas))
            )
        return _live_rows_for_keys(history_df, keys_df, layout)

    @contextlib.contextmanager
    def expecting(self, drafts: Sequence[Draft]) -> Iterator[None]:
        """Mark ``drafts`` as pending merges so that downstream refreshes can share scans."""
        self._expected, self._at_stake = [draft.part for draft in drafts], {}
        # Allow enough concurrent writers for a task to write a pass without sorting rows by draft.
        writer_conf = {
            "spark.sql.maxConcurrentOutputFileWriters": str(MERGES_PER_PASS + 1)
        }
        try:
            with using(self.spark, writer_conf):
                yield
        finally:
            self._expected, self._at_stake, self.prepared = [], {}, {}

    def expected_after(self, part: Part) -> list[Part]:
        """Return the pending parts after ``part`` that fit in the same pass."""
        if part not in self._expected:
            return []
        index = self._expected.index(part)
        return self._expected[index + 1 : index + MERGES_PER_PASS]

    def read_draft(self, draft: Draft) -> DataFrame:
        return self.scan(draft.schema, [draft.part])

    def scan(self, schema: StructType, parts: Sequence[Part]) -> DataFrame:
        """Read all rows in ``parts``, including those superseded by a merge."""
        file_format = (parts[0] if parts else self.layout).file_format
        return self.spark.read.load(
            [part.folder for part in parts], file_format, schema
        )

    def scan_numbered(
        self, version: Version, parts: Sequence[Part], index_col: str
    ) -> DataFrame:
        """Read all rows in ``parts``, adding each row's zero-based part index as ``index_col``."""
        df = self.spark.sql(self._catalog.relation(version, parts))
        return df.selectExpr("*", f"int({len(parts)} - _age) AS {index_col}").drop(
            "_age"
        )

    def write_draft(self, rows: DataFrame) -> Draft:
        """Write ``rows`` to a new directory without committing them."""
        folder = self._new_folder()
        rows.write.save(folder, self.layout.file_format, **NO_SUCCESS_MARKER_OPTIONS)
        return self._draft_in(folder, rows.schema)

    def write_drafts(
        self,
        rows: DataFrame,
        partition_col: str,
        partition_values: Sequence[int],
        **options: Any,
    ) -> list[Draft]:
        """Write one draft per partition value in a single pass, dropping ``partition_col``."""
        folder = self._new_folder()
        schema = rows.drop(partition_col).schema
        if partition_values:
            writer = rows.withColumnRenamed(partition_col, "piece").write.options(
                **NO_SUCCESS_MARKER_OPTIONS, **options
            )
            writer.partitionBy("piece").save(folder, self.layout.file_format)
        return [
            self._draft_in(f"{folder}/piece={value}", schema)
            for value in partition_values
        ]

    def write_base(self, rows: DataFrame, min_buckets: int = 1) -> Draft:
        """Write a draft of the whole table, bucketed by key if the layout allows.

        All but small tables get one bucket per shuffle partition, so rows just reduced to one per
        key are written without another shuffle. Large tables get more buckets, not larger ones.
        """
        if not self.layout.can_bucket:
            return self.write_draft(rows)
        num_buckets = min(
            shuffle_partitions(self.spark), estimated_bytes(rows) // MIN_BUCKET_BYTES
        )
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        num_buckets = min(
            max(partitions_for(rows) or num_buckets, min_buckets), max_buckets
        )
        key_cols = self.layout.key
        folder = self._new_folder()
        self._catalog.create_database()
        writer = rows.repartition(num_buckets, *key_cols).write.options(
            path=folder, **NO_SUCCESS_MARKER_OPTIONS
        )
        helper_table = self._catalog.helper_name(folder)
        writer.bucketBy(num_buckets, *key_cols).saveAsTable(
            helper_table, self.layout.file_format
        )
        return self._draft_in(folder, rows.schema, num_buckets)

    def write_addition(self, rows: DataFrame) -> Draft:
        """Write a draft to append or merge. A table's first rows are written as its base."""
        head = self.current()
        has_base = head is not None and any(part.size for part in head.parts)
        return self.write_draft(rows) if has_base else self.write_base(rows)

    def require_sound_keys(self, draft: Draft) -> None:
        """Raise if ``draft`` would violate the table's unique key constraint, if it has one."""
        if self.layout.key and self.layout.unique:
            require_sound_keys(
                self.read_draft(draft), self.layout.key, self.layout.null_is_key
            )

    def create(self, schema: StructType) -> Version:
        """Commit an empty first version if the table does not exist."""
        if not self.exists():
            empty_draft = self._draft_in(self._new_folder(), schema)
            self.switch("create", empty_draft.schema, [empty_draft.part], {})
        return self.current()

    def replace(
        self, rows: DataFrame | Draft, notes: Mapping[str, Any] | None = None
    ) -> Version:
        """Replace the table's contents with ``rows``, resetting its load history and notes."""
        draft = rows if isinstance(rows, Draft) else self.write_base(rows)
        return self.switch("replace", draft.schema, [draft.part], notes or {})

    def append(
        self,
        rows: DataFrame | Draft,
        loads: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Append ``rows`` without reading or rewriting existing data, creating the table if needed.

        In a keyed table, appending a row whose key already exists acts as an upsert.
        """
        return self._add("append", rows, loads, notes or {})

    def merge(
        self,
        rows: DataFrame | Draft,
        loads: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Upsert ``rows`` by key, creating the table if needed.

        Only ``rows`` is written (merge-on-read), so the cost scales with the size of the change
        rather than the size of the table.
        """
        if not self.layout.key:
            raise ValueError(f"{self.name} has no key to merge on")
        return self._add("merge", rows, loads, notes or {})

    def switch(
        self,
        operation: str,
        schema: StructType,
        parts: Sequence[Part],
        notes: Mapping[str, Any],
        loads: Sequence[str] = (),
    ) -> Version:
        """Commit ``parts`` as the table's next version."""
        head = self.current()
        now = datetime.now(UTC).isoformat()
        number = head.number + 1 if head else 1
        version = Version(
            number, operation, now, schema, self.layout, parts, loads, dict(notes)
        )
        self.files.write_text(self._record_path(number), version.to_json())
        self._last_seen = Version.from_json(version.to_json())
        log.info("%s: version %d (%s)", self.name, number, operation)
        if self._registers_commits:
            self.register()
        return self._last_seen

    def register(self) -> None:
        """Register the current version in the Spark catalog. Commits do this automatically."""
        if head := self.current():
            self._catalog.show(head)

    @contextlib.contextmanager
    def registering_once(self) -> Iterator[None]:
        """Defer catalog registration until the block exits, registering only the last commit."""
        was_registering, self._registers_commits = self._registers_commits, False
        try:
            yield
        finally:
            self._registers_commits = was_registering
            if was_registering:
                self.register()

    def _add(
        self,
        operation: str,
        rows: DataFrame | Draft,
        loads: Sequence[str],
        notes: Mapping[str, Any],
    ) -> Version:
        head = self.current()
        if loads and self.loads().issuperset(loads):
            log.info("%s: %s is already loaded", self.name, ", ".join(loads))
            return head
        if head:
            self._require_fit(head, rows.schema)
        if not isinstance(rows, Draft):
            rows = self.write_addition(rows)
            self.require_sound_keys(rows)
        parts = [
            *(part for part in (head.parts if head else ()) if part.size),
            rows.part,
        ]
        merged_notes = {**(head.notes if head else {}), **notes}
        return self.switch(operation, rows.schema, parts, merged_notes, loads)

    def _require_fit(self, head: Version, schema: StructType) -> None:
        if schema.simpleString() != head.schema.simpleString():
            raise ValueError(
                f"{self.name} holds {head.schema.simpleString()}, not {schema.simpleString()}"
            )
        if head.layout != self.layout:
            raise ValueError(
                f"{self.name} is stored with {head.layout}, not {self.layout}"
            )

    def _new_folder(self) -> str:
        return f"{self.root}/data/{uuid.uuid4().hex}"

    def _draft_in(self, folder: str, schema: StructType, num_buckets: int = 0) -> Draft:
        self.files.make_folder(folder)
        normalized_schema = StructType(
            [StructField(column.name, column.dataType) for column in schema]
        )
        part = Part(
            folder, *self.files.usage(folder), self.layout.file_format, num_buckets
        )
        return Draft(part, normalized_schema)

    def _record_path(self, number: int) -> str:
        return f"{self.root}/_versions/{number:010d}.json"


def _live_rows_for_keys(
    history_df: DataFrame, keys_df: DataFrame, layout: Layout
) -> DataFrame:
    """Return the latest rows by ``_age`` for keys that may be in ``keys_df``, without tombstones."""
    candidates_df = prefilter_by_keys(history_df, keys_df, layout.key)
    ranked_df = candidates_df.selectExpr("*", f"{last_write_rank(layout)} AS _rank")
    return ranked_df.filter(f"_rank = 1 AND {layout.is_live}").drop("_rank", "_age")
