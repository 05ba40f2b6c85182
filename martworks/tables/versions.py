"""Table version metadata: each version's data directories and the commit that produced it."""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Layout:
    """A table's storage format and merge semantics."""

    # Merge key columns. Empty for tables that are only rebuilt or appended to.
    key: tuple[str, ...] = ()
    # False if a key can have multiple rows, which a merge replaces as a group.
    unique: bool = True
    # True if null is a valid key value. Otherwise stored rows must have non-null keys.
    null_is_key: bool = False
    # SQL predicate that identifies tombstones: merged rows that delete their key.
    deleted_when: str | None = None
    # Any Spark file format that preserves types and values, such as orc.
    file_format: str = "parquet"

    def __post_init__(self):
        object.__setattr__(self, "key", tuple(self.key))
        object.__setattr__(self, "file_format", self.file_format.lower())
        if self.file_format in ("csv", "json", "text", "xml"):
            raise ValueError(
                f"{self.file_format} would not keep every value of a table"
            )

    @property
    def can_bucket(self) -> bool:
        """Whether the table has a key that is joined with plain, not null-safe, equality."""
        return bool(self.key) and not self.null_is_key

    @property
    def is_live(self) -> str:
        """SQL predicate that filters out tombstones."""
        return f"({self.deleted_when}) IS NOT TRUE" if self.deleted_when else "true"


@dataclass(frozen=True)
class Part:
    """An immutable directory of data files."""

    folder: str
    size: int
    files: int
    file_format: str = "parquet"
    # Number of buckets on the table's key, or 0 if unbucketed.
    buckets: int = 0


@dataclass(frozen=True)
class Draft:
    """Staged data that is fully written but not yet committed to a version."""

    part: Part
    schema: StructType


@dataclass(frozen=True)
class Version:
    """A complete snapshot of a table."""

    number: int
    operation: str
    committed_at: str
    schema: StructType
    layout: Layout
    # Oldest first. In a keyed table, the first part is the base and the rest are deltas.
    parts: Sequence[Part]
    # The deliveries or files ingested by this version.
    loads: Sequence[str]
    # Writer-defined metadata, such as a high-water mark. Carried forward to later versions.
    notes: Mapping[str, Any]

    def with_draft(self, draft: Draft) -> Version:
        """Return a preview of this version with ``draft`` merged in, to read before committing."""
        return dataclasses.replace(self, parts=[*self.parts, draft.part])

    def as_changes(self, parts: Sequence[Part]) -> Version:
        """Return a copy of this version limited to ``parts``, with tombstones visible."""
        layout = dataclasses.replace(self.layout, deleted_when=None)
        return dataclasses.replace(self, parts=parts, layout=layout)

    def to_json(self) -> str:
        nested_fields = {
            "schema": self.schema.jsonValue(),
            "layout": dataclasses.asdict(self.layout),
            "parts": [dataclasses.asdict(part) for part in self.parts],
        }
        return json.dumps(vars(self) | nested_fields, indent=1)

    @classmethod
    def from_json(cls, text: str) -> Version:
        manifest = json.loads(text)
        manifest["schema"] = StructType.fromJson(manifest["schema"])
        manifest["layout"] = Layout(**manifest["layout"])
        manifest["parts"] = [Part(**part) for part in manifest["parts"]]
        return cls(**manifest)
