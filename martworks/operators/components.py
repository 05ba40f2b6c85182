"""Connected components by iterative graph contraction.

Implements the randomised contraction algorithm of Bögeholz, Brand and Todor, "In-database
connected component analysis" (ICDE 2020). Each step merges every node into its lowest-ranked
neighbour under a new pseudo-random order. The graph shrinks by a constant factor on average, so
even a long chain takes a logarithmic number of steps, each cheaper than the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from martworks.operators.skew import skew_join
from martworks.scratch import materialize
from martworks.session import fits_broadcast


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edge columns ``a`` and ``b``.

    Returns ``node`` and ``component`` for each node connected to another node. Each component is
    labelled by one of its nodes. Steps are materialized to limit recomputation after executor loss.
    """
    mappings = []
    edges = materialize(_distinct_edges(edges))
    while True:
        mappings.append(materialize(_find_representatives(edges, step=len(mappings))))
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, mappings[-1])
        edges = materialize(_distinct_edges(edges))
        if edges.isEmpty():
            break

    # Compose in reverse so each large mapping is joined once. Small ones are applied in one pass.
    pending: list[DataFrame] = []
    for mapping in reversed(mappings):
        if mapping is not mappings[0] and fits_broadcast(mapping):
            pending.insert(0, mapping)
            continue
        for labels in pending:
            mapping = _relabel_nodes(mapping, "component", labels)
        pending = [materialize(mapping) if pending else mapping]
    return pending[0]


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = (least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _find_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours for this step."""

    def sort_key(node: str) -> Column:
        # The first step orders by id, so a star centred on its smallest id contracts immediately.
        rank = xxhash64(lit(step), node) if step else lit(0)
        return struct(rank.alias("rank"), col(node).alias("node"))

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("first"),
    )
    return candidates.groupBy("node").agg(F.min("first")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unmatched nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    joined = skew_join(df, lookup, [column])
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)
