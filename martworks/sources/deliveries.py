"""Change feeds and their deliveries (numbered batches)."""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if

from martworks.sources.raw import read_verified_source

# Key column of each feed of full-row upserts.
FEED_KEYS = {"raw_order_updates": "order_id", "raw_customer_updates": "customer_id"}
# Key column of each feed that can also contain deletes.
CHANGELOG_KEYS = {"raw_order_changelog": "order_id"}
_LOAD_WITH_COUNT_PATTERN = re.compile(r"(.+) with (\d+) changes")


@dataclass(frozen=True)
class Delivery:
    """One batch of a change feed."""

    # Identifier that a table records to mark this batch as loaded.
    load_id: str
    batch_no: int
    null_key_rows: int
    distinct_changes: int

    @property
    def loads(self) -> list[str]:
        """The entries a table records on loading this batch: its load ID and its change count."""
        return [self.load_id, f"{self.load_id} with {self.distinct_changes} changes"]


@dataclass(frozen=True)
class Feed:
    """A change feed in which each row is the full new state of the record identified by ``key``."""

    key: str
    rows: DataFrame
    # Oldest first.
    deliveries: Sequence[Delivery]

    @classmethod
    def of(cls, changes_df: DataFrame, name: str, key: str) -> Feed:
        """Build a feed from ``changes_df``, collecting only one summary row per batch."""
        count_exprs = count_if(col(key).isNull()), count_distinct("change_id")
        batches = sorted(changes_df.groupBy("batch_no").agg(*count_exprs).collect())
        deliveries = [Delivery(f"{name}/{batch.batch_no}", *batch) for batch in batches]
        return cls(key, changes_df, deliveries)

    @property
    def batch_numbers(self) -> list[int]:
        return [delivery.batch_no for delivery in self.deliveries]

    def rows_of(self, delivery: Delivery) -> DataFrame:
        return self.rows.filter(col("batch_no") == delivery.batch_no)

    def only(self, predicate: Callable[[Delivery], bool]) -> Feed:
        """Keep the batches that match ``predicate``. Filter pushdown lets scans skip the rest."""
        selected = [delivery for delivery in self.deliveries if predicate(delivery)]
        df = self.rows.filter(
            col("batch_no").isin([delivery.batch_no for delivery in selected])
        )
        return dataclasses.replace(self, rows=df, deliveries=selected)

    def pending(self, applied_loads: Collection[str]) -> Feed:
        """Return a feed of the batches not yet recorded in ``applied_loads``.

        Redelivered changes are skipped. Raises if an already loaded batch has gained new
        changes (e.g. from a late-arriving file), because skipping it would lose them.
        """
        loaded_counts = {
            m[1]: int(m[2])
            for m in map(_LOAD_WITH_COUNT_PATTERN.fullmatch, applied_loads)
            if m
        }
        for delivery in self.deliveries:
            load_id = delivery.load_id
            change_count = delivery.distinct_changes
            if change_count > loaded_counts.get(load_id, change_count):
                raise ValueError(
                    f"{load_id} has grown from {loaded_counts[load_id]} to {change_count} changes since it was "
                    "loaded; move the further ones to a new batch"
                )
        return self.only(lambda delivery: delivery.load_id not in applied_loads)


def read_feed(spark: SparkSession, data_dir: str, name: str) -> Feed:
    """Read a change feed by name, raising if any file does not match the declared schema."""
    key = (FEED_KEYS | CHANGELOG_KEYS)[name]
    return Feed.of(read_verified_source(spark, data_dir, name), name, key)
