"""Mix the sources of a corpus according to target weights.

Each document gets a pseudorandom hash key. Each source is range-partitioned and sorted by that key,
so even the largest source is spread across tasks, and a distributed prefix sum of document sizes
finds the cutoff document where its budget is exhausted. A budget larger than the source is filled
with full epochs first. Mixing then needs only one cutoff per source, so texts are never shuffled.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    explode,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from martworks.llm.words import word_count
from martworks.operators.combine import join_on_key, create_literal_df
from martworks.operators.skew import SLICES_PER_PARTITION
from martworks.scratch import materialize
from martworks.session import shuffle_partitions

Source = str | None

# Sources with fewer documents than this are sorted as a single range.
MIN_RANGE_DOCUMENTS = 1000
BUDGET_SCHEMA = "source string, source_size long, target double, epochs long, rest long, ranges long"
END_OF_WORD = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def allocate_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a source's ``max_epochs``."""
    shares = {source: Fraction(weights.get(source, 0)) for source in sizes}
    if min([total, max_epochs, *shares.values()]) < 0:
        raise ValueError("weights, the total and the epochs cannot be negative")
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining = Fraction(total)
    remaining_weight = sum(shares.values())
    # Process sources in the order they reach their cap, so a single pass is enough.
    for source in sorted(
        filter(shares.get, sizes), key=lambda name: sizes[name] / shares[name]
    ):
        limit = Fraction(max_epochs) * sizes[source]
        targets[source] = min(limit, remaining * shares[source] / remaining_weight)
        remaining = remaining - targets[source]
        remaining_weight = remaining_weight - shares[source]
    return targets


@dataclass(frozen=True)
class Mix:
    """A mixing plan: the corpus, its materialized document sizes and per-source cutoffs."""

    docs: DataFrame
    sizes: DataFrame
    cuts: DataFrame
    seed: int
    counts_words: bool

    def allotments(self) -> DataFrame:
        """Return ``doc_id, source, size, source_size, target`` and the size ``taken`` per row."""
        sampled_size = col("epochs") * col("size") + _partial_epoch_words(col("size"))
        return self._with_cut(self.sizes).select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            sampled_size.alias("taken"),
        )

    def documents(self, whole: bool = False) -> DataFrame:
        """Return the mixed corpus with all columns, repeating each row once per epoch it is in.

        A source's last epoch ends within a document, whose text is truncated at that word. With
        ``whole``, that document is included in full if at least half of it fits, and is dropped
        otherwise. A mix based on precomputed token counts requires ``whole=True``.
        """
        if not (whole or self.counts_words):
            raise ValueError(
                "token counts do not tell where to cut a text; pass whole=True"
            )
        keyed_df = self.docs.select(
            *_source_and_sort_key(self.seed), struct("*").alias("row")
        )
        at_cutoff = col("key") == col("cut_key")
        half_fits = 2 * col("cut_words") >= col("cut_size")
        has_extra_copy = (col("key") < col("cut_key")) | (
            at_cutoff & half_fits & lit(whole)
        )
        copy_counts_df = self._with_cut(keyed_df).select(
            "row",
            (col("epochs") + when(has_extra_copy, 1).otherwise(0)).alias("copies"),
            when(
                at_cutoff & lit(not whole), _partial_epoch_words(word_count("row.text"))
            ).alias("part"),
        )
        # Copy 0 is the truncated copy.
        exploded_df = copy_counts_df.withColumn(
            "copy", explode(sequence(lit(0), "copies"))
        )
        words = F.slice(split("row.text", END_OF_WORD), 1, col("part").cast("int"))
        truncated_row = col("row").withField("text", array_join(words, ""))
        row = when(col("copy") > 0, col("row")).otherwise(truncated_row)
        return exploded_df.filter("copy > 0 OR part > 0").select(inline(array(row)))

    def _with_cut(self, df: DataFrame) -> DataFrame:
        return join_on_key(
            df, broadcast(self.cuts), ["source"], "inner", null_safe=True
        )


def mix_sources(
    docs_df: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    share: float = 1.0,
    max_epochs: float = 4,
    seed: int = 0,
    max_sources: int = 100_000,
    tokens_column: str | None = None,
) -> Mix:
    """Plan a mix of ``share`` times the corpus size from ``doc_id``, ``source`` and ``text``.

    Sizes are word counts, unless ``tokens_column`` provides a token count for each text. Null and
    negative counts are treated as 0.

    ``weights`` maps each source to its weight, defaulting to 0. A sequence of weights is assigned
    round-robin to the sources in code point order, nulls last. Targets are met to the nearest word.

    Null is a valid source, and a null text has no words. Sort keys are derived from the seed, id
    and text, so results are deterministic. Duplicate rows are all counted and sampled identically;
    if the cutoff falls on them, each contributes the same whole number of words. Other columns are
    unchanged, and empty input yields empty output. One row per source is collected and broadcast,
    so exceeding ``max_sources`` raises ``ValueError``.
    """
    doc_size = greatest(tokens_column, lit(0)) if tokens_column else word_count("text")
    sizes_df = docs_df.select(
        "doc_id", *_source_and_sort_key(seed), doc_size.cast("long").alias("size")
    )
    sizes_df = materialize(sizes_df)
    source_stats_df = sizes_df.groupBy("source").agg(F.sum("size"), F.count("*"))
    source_stats = source_stats_df.limit(max_sources + 1).collect()
    if len(source_stats) > max_sources:
        raise ValueError(f"source has more than max_sources={max_sources} values")
    totals = {source: size for source, size, _ in source_stats}
    if not isinstance(weights, Mapping):
        sorted_sources = sorted(totals, key=lambda source: (source is None, source))
        weights = dict(zip(sorted_sources, itertools.cycle(weights)))
    targets = allocate_source_targets(
        totals, weights, Fraction(share) * sum(totals.values()), max_epochs
    )
    max_ranges = SLICES_PER_PARTITION * shuffle_partitions(docs_df.sparkSession)
    docs_per_range = max(
        MIN_RANGE_DOCUMENTS, sum(count for *_, count in source_stats) / max_ranges
    )

    def build_budget_row(source: Source, size: int, count: int) -> tuple:
        epochs, remainder = divmod(round(targets[source]), max(size, 1))
        return (
            source,
            size,
            float(targets[source]),
            epochs,
            remainder,
            math.ceil(count / docs_per_range),
        )

    budgets_df = create_literal_df(
        docs_df.sparkSession,
        itertools.starmap(build_budget_row, source_stats),
        BUDGET_SCHEMA,
    )
    return Mix(
        docs_df,
        sizes_df,
        _cuts(sizes_df, budgets_df),
        seed,
        counts_words=not tokens_column,
    )


def _source_and_sort_key(seed: int) -> tuple[Column, Column]:
    key = xxhash64(lit(seed), "doc_id", "text")
    return col("source").cast("string").alias("source"), key.alias("key")


def _cuts(sizes_df: DataFrame, budgets_df: DataFrame) -> DataFrame:
    """Add each budget's last-epoch cutoff: its key, its size and the number of words to include."""
    joined_df = join_on_key(
        sizes_df, broadcast(budgets_df), ["source"], "inner", null_safe=True
    )
    # Keys are uniformly distributed, so equal-width ranges have similar document counts.
    range_id = floor((col("key") / 2.0**64 + 0.5) * col("ranges"))
    prefix_sums_df = _prefix_sums(joined_df.withColumn("range", range_id))
    cutoffs_df = prefix_sums_df.filter(
        "before <= rest AND rest < before + size"
    ).selectExpr(
        "source", "key AS cut_key", "size AS cut_size", "rest - before AS cut_words"
    )
    return materialize(
        join_on_key(budgets_df, cutoffs_df, ["source"], "left", null_safe=True)
    )


def _prefix_sums(df: DataFrame) -> DataFrame:
    """Return each distinct key's ``size`` and exclusive prefix sum (``before``) within its source.

    Each range is sorted and summed independently, then offset by the totals of preceding ranges.
    The offsets have one row per range, so the source and shuffle partition counts bound their size.
    """
    total_size = F.sum("size").alias("size")
    range_cols = ["source", "range"]

    def sum_preceding(order_col: str, *partition_cols: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("size")

    totals_df = df.groupBy(*range_cols).agg(total_size)
    offsets_df = totals_df.select(
        *range_cols, sum_preceding("range", "source").alias("offset")
    )
    key_sizes_df = df.groupBy(*range_cols, "key", "rest").agg(total_size)
    local_sums_df = key_sizes_df.withColumn("before", sum_preceding("key", *range_cols))
    joined_df = join_on_key(
        local_sums_df, broadcast(offsets_df), range_cols, "inner", null_safe=True
    )
    return joined_df.withColumn("before", col("offset") + col("before"))


def _partial_epoch_words(size: Column) -> Column:
    """Return how many words a document of this size contributes to its source's partial epoch."""
    prorated_words = floor(col("cut_words") * size / col("cut_size"))
    before_cutoff = col("key") < col("cut_key")
    at_cutoff = col("key") == col("cut_key")
    return when(before_cutoff, size).when(at_cutoff, prorated_words).otherwise(0)
