"""Exact similarity edges within dense candidate groups (crowds) that filtering cannot prune.

A typical crowd is thousands of pages from one template, with most pairs just below the threshold.
Members are hashed into blocks of bounded size, and each task compares a pair of blocks (a tile) by
matrix multiplication. Candidate pairs never become rows: a task returns fewer edges than it has
input sets. Pairs within a crowd's largest component are skipped, so the cost is proportional to
the crowd size times the number of members outside that component.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from martworks.operators.skew import skew_join
from martworks.scratch import materialize
from martworks.session import shuffle_partitions

BLOCK_SETS = 2048
BLOCK_ELEMENTS = 1_000_000
# Number of elements per chunk of the matrix multiplication.
ELEMENTS_AT_A_TIME = 2048
EDGE_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def find_spanning_edges(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges ``a, b`` that preserve the connectivity of each crowd's similarity graph.

    ``members`` must be materialized, with each set's ``crowd``, ``id``, ``size`` and ``component``.
    """
    by_component = members.groupBy("crowd", "component").agg(
        greatest(count("*") / BLOCK_SETS, F.sum("size") / BLOCK_ELEMENTS).alias(
            "blocks"
        )
    )
    layouts = by_component.groupBy("crowd").agg(
        max_by("component", struct("blocks", "component")).alias("largest"),
        ceil(F.max("blocks")).alias("inner_blocks"),
        ceil(F.sum("blocks") - F.max("blocks")).alias("outer_blocks"),
    )
    multi_component_layouts = materialize(layouts.filter("outer_blocks > 0"))
    with_layout = skew_join(members, multi_component_layouts, ["crowd"], "inner")
    with_elements = skew_join(
        with_layout, sets.select("id", "elements"), ["id"], "inner", keyed_like=members
    )
    tiled = with_elements.select("crowd", "id", "elements", *_assign_block_pairs())
    tile_key = ("crowd", least("block", "partner"), greatest("block", "partner"))

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_pylist()
        pairs = _spanning_pairs(_build_adjacency_matrix(tile, threshold))
        return pa.Table.from_pylist(
            [{"a": ids[a], "b": ids[b]} for a, b in pairs], EDGE_SCHEMA
        )

    tiled = tiled.withColumn("tile", concat_ws(" ", *tile_key))
    by_tile = tiled.repartition(shuffle_partitions(sets.sparkSession), "tile").groupBy(
        "tile"
    )
    return by_tile.applyInArrow(find_tile_edges, "a long, b long")


def _assign_block_pairs() -> tuple[Column, Column]:
    """Return each set's ``block`` and the ``partner`` blocks to compare it with.

    Inner blocks hold the largest component. They are numbered last and pair only with outer blocks.
    """
    is_inner = col("component") == col("largest")
    n_inner = col("inner_blocks")
    n_outer = col("outer_blocks")
    id_hash = xxhash64("id")
    block = when(is_inner, n_outer + pmod(id_hash, n_inner)).otherwise(
        pmod(id_hash, n_outer)
    )
    n_partners = when(is_inner, n_outer).otherwise(n_outer + n_inner)
    return block.alias("block"), explode(sequence(lit(0), n_partners - 1)).alias(
        "partner"
    )


def _build_adjacency_matrix(tile: pa.Table, threshold: Fraction) -> np.ndarray:
    """Build the symmetric adjacency matrix between a tile's two blocks, which may be the same.

    Two sets are adjacent when their Jaccard similarity is at least ``threshold``.
    """
    blocks = tile["block"].to_numpy()
    sets = tile["elements"].combine_chunks()
    left = np.flatnonzero(blocks == blocks.min())
    right = np.flatnonzero(blocks == blocks.max())
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    numerator, denominator = threshold.as_integer_ratio()
    scores = _intersection_sizes(sets.take(left), sets.take(right))
    scores *= numerator + denominator
    scores -= numerator * sizes[right]
    adjacency = np.zeros((len(sets), len(sets)), bool)
    adjacency[np.ix_(left, right)] = scores >= numerator * sizes[left, np.newaxis]
    return adjacency | adjacency.T


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of every pair of left and right sets."""
    shared = np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for lhs, rhs in zip(
        _iter_incidence_chunks(left, shared), _iter_incidence_chunks(right, shared)
    ):
        overlaps += (lhs @ rhs.T).astype(np.int32)
    return overlaps


def _iter_incidence_chunks(
    sets: pa.ListArray, shared: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield column chunks of the incidence matrix of ``sets`` by the sorted ``shared`` elements."""
    elements = sets.flatten().to_numpy()
    is_shared = np.isin(elements, shared)
    rows = sets.value_parent_indices().to_numpy()[is_shared]
    chunk_ids, columns = np.divmod(
        shared.searchsorted(elements[is_shared]), ELEMENTS_AT_A_TIME
    )
    for chunk_id, start in enumerate(range(0, len(shared), ELEMENTS_AT_A_TIME)):
        matrix = np.zeros(
            (len(sets), min(ELEMENTS_AT_A_TIME, len(shared) - start)), np.float32
        )
        matrix[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
        yield matrix


def _spanning_pairs(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield pairs that link the first node of each connected component to its other nodes."""
    unvisited = np.ones(len(adjacency), bool)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            yield from ((root, node) for node in frontier)
