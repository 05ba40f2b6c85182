"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

A vector is a row of ``id``, ``terms`` and integer ``weights``, which may be negative. Vectors are
hash-partitioned into shards and queries into blocks, and each (block, shard) pair is searched in a
single task. Nothing is broadcast, and task memory depends only on the shard and block sizes.

Each query term has an upper bound on its score contribution. Terms whose combined upper bounds
cannot exceed the current k-th best score are non-essential. Only the essential terms' posting
lists are traversed; the non-essential ones are probed for rows that can still reach the top k.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
)

from martworks.session import shuffle_partitions

# Segment sizes grow geometrically, so the pruning threshold is already high for the large ones.
FIRST_SEGMENT_ROWS = 1024
SEGMENT_GROWTH = 8
MAX_SCORE = 2**63 - 1
SCORE_OVERFLOW_MESSAGE = "the weights are too large for 64-bit scores; scale them down"
HIT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())]
)

Query = Sequence[tuple[int, int]]


class Postings(NamedTuple):
    """A term's posting list: sorted row indices, their weights, and the min and max weight."""

    rows: np.ndarray
    weights: np.ndarray
    least: int
    greatest: int

    def bound(self, query_weight: int) -> int:
        return max(0, query_weight * self.least, query_weight * self.greatest)

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up the term's weight in each given row, returning 0 where the term is absent."""
        positions = self.rows[:-1].searchsorted(rows)
        return self.weights[positions] * (self.rows[positions] == rows)


def _flatten_vectors(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return terms, rows and weights sorted by (term, row), summing the weights of duplicates."""
    term_lists = vectors["terms"].combine_chunks()
    terms = term_lists.flatten().to_numpy()
    sort_order = terms.argsort(kind="stable")
    terms = terms[sort_order]
    rows = term_lists.value_parent_indices().to_numpy()[sort_order]
    weights = vectors["weights"].combine_chunks().flatten().to_numpy()[sort_order]

    is_duplicate = (terms[1:] == terms[:-1]) & (rows[1:] == rows[:-1])
    if not is_duplicate.any():
        return terms, rows, weights
    group_starts = np.flatnonzero(np.append(True, ~is_duplicate))
    if np.abs(np.add.reduceat(weights.astype(float), group_starts)).max() >= MAX_SCORE:
        raise OverflowError(SCORE_OVERFLOW_MESSAGE)
    return (
        terms[group_starts],
        rows[group_starts],
        np.add.reduceat(weights, group_starts),
    )


class Segment:
    """An inverted index over a slice of a shard's vectors."""

    def __init__(self, vectors: pa.Table):
        self.ids = vectors["id"].to_numpy()
        terms, rows, weights = _flatten_vectors(vectors)
        vocabulary, starts = np.unique(terms, return_index=True)
        groups = zip(
            vocabulary.tolist(),
            np.split(rows, starts[1:]),
            np.split(weights, starts[1:]),
        )
        self.postings = {
            term: Postings(
                term_rows,
                term_weights,
                int(term_weights.min()),
                int(term_weights.max()),
            )
            for term, term_rows, term_weights in groups
        }

    def above(self, query: Query, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of all vectors that score above ``threshold``."""
        lookups = ((weight, self.postings.get(term)) for term, weight in query)
        entries = [(p.bound(weight), weight, p) for weight, p in lookups if p]
        if (
            sum(abs(weight) * max(-p.least, p.greatest) for _, weight, p in entries)
            > MAX_SCORE
        ):
            raise OverflowError(SCORE_OVERFLOW_MESSAGE)
        entries.sort(key=lambda entry: entry[0])
        cumulative_bounds = list(
            itertools.accumulate((entry[0] for entry in entries), initial=0)
        )
        num_non_essential = max(
            0, bisect.bisect_right(cumulative_bounds, threshold) - 1
        )

        scores = np.zeros(len(self.ids), np.int64)
        for _, weight, postings in entries[num_non_essential:]:
            np.add.at(scores, postings.rows, weight * postings.weights)
        rows = np.flatnonzero(scores > threshold - cumulative_bounds[num_non_essential])
        scores = scores[rows]

        while num_non_essential and len(rows):
            num_non_essential -= 1
            _, weight, postings = entries[num_non_essential]
            scores += weight * postings.probe(rows)
            competitive = np.flatnonzero(
                scores > threshold - cumulative_bounds[num_non_essential]
            )
            rows = rows[competitive]
            scores = scores[competitive]
        return self.ids[rows], scores


class Shard:
    """Index segments ordered by id, so a later vector must strictly exceed the k-th best score."""

    def __init__(self, vectors: pa.Table):
        vectors = vectors.sort_by("id")
        self._segments = []
        start, end = 0, FIRST_SEGMENT_ROWS
        while start < len(vectors):
            self._segments.append(Segment(vectors[start:end]))
            start, end = end, end * SEGMENT_GROWTH

    def best(
        self, query: Query, k: int, excluded_id: int | None
    ) -> Iterator[tuple[int, int]]:
        """Return the ids and scores of the top ``k`` vectors, skipping ``excluded_id``."""
        ids, scores = np.empty((2, 0), np.int64)
        for segment in self._segments:
            threshold = int(scores[-1]) if len(scores) == k else -math.inf
            candidate_ids, candidate_scores = segment.above(query, threshold)
            is_eligible = candidate_ids != excluded_id
            ids = np.concatenate([ids, candidate_ids[is_eligible]])
            scores = np.concatenate([scores, candidate_scores[is_eligible]])
            top_indices = (-scores).argsort(kind="stable")[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
        return zip(ids.tolist(), scores.tolist())


def quantize(
    rows: DataFrame, id_column: str, vector_column: str, scale: int = 256
) -> DataFrame:
    """Quantize dense vectors for search: dimension i is term i with weight ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped. Shorter vectors
    are treated as zero-padded.
    """
    vector = col(vector_column).cast("array<double>")
    return rows.filter(forall(vector, lambda x: F.abs(x) < math.inf)).select(
        col(id_column).alias("id"),
        transform(vector, lambda x, i: i).alias("terms"),
        transform(vector, lambda x: floor(x * scale)).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` vectors, or all if fewer, as ``query_id, rank, id, score``.

    Ties go to the smaller id, and a vector with no terms in common scores 0. Rows with a null id,
    term or weight, or with mismatched array lengths, are dropped. Rows are deduplicated by id,
    keeping the lexicographically greatest vector. Other columns are ignored, and the result is
    empty if either input is. The weights of a repeated term are summed, so a token list with
    weights of 1 yields term frequencies. Weights that could overflow a score raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _deduplicate_by_id(queries)
    vectors = _deduplicate_by_id(vectors)
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        index, hits = Shard(shard), []
        for row in block.to_pylist():
            query = list(zip(row["terms"], row["weights"]))
            top_hits = index.best(query, k, row["id"] if exclude_own_id else None)
            hits += [dict(zip(HIT_SCHEMA.names, (row["id"], *hit))) for hit in top_hits]
        return pa.Table.from_pylist(hits, HIT_SCHEMA)

    query_blocks = queries.withColumns(
        {
            "block": _hash_partition_id(num_blocks),
            "shard": _explode_partition_ids(num_shards),
        }
    )
    vector_shards = vectors.withColumns(
        {
            "block": _explode_partition_ids(num_blocks),
            "shard": _hash_partition_id(num_shards),
        }
    )
    # Set the partition count explicitly: each pair needs far more compute than its size suggests.
    num_partitions = 4 * min(
        num_blocks * num_shards, shuffle_partitions(vectors.sparkSession)
    )
    query_blocks, vector_shards = (
        df.repartition(num_partitions, "block", "shard").groupBy("block", "shard")
        for df in (query_blocks, vector_shards)
    )
    hits = query_blocks.cogroup(vector_shards).applyInArrow(
        search_shard, "query_id long, id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    array_columns = [
        col(name).cast("array<long>").alias(name) for name in ("terms", "weights")
    ]
    has_no_nulls = forall(concat("terms", "weights"), lambda value: value.isNotNull())
    valid_rows = rows.filter(
        col("id").isNotNull() & has_no_nulls & (size("terms") == size("weights"))
    )
    by_id = valid_rows.groupBy(col("id").cast("long").alias("id"))
    return by_id.agg(F.max(struct(*array_columns)).alias("vector")).select(
        "id", "vector.*"
    )


def _hash_partition_id(count: int) -> Column:
    return pmod(F.hash("id"), lit(count))


def _explode_partition_ids(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))
