"""Exact Jaccard set similarity join, and document clustering over the resulting edges.

A set is a row of ``id`` and distinct ``elements``; a pair or edge is a row of ``a`` and ``b``.
Candidates are pruned by length, prefix and positional filters (Xiao, Wang, Lin and Yu, WWW 2008),
with no false negatives. A *posting list* holds the sets in one length partition whose prefix
contains a given element. Sets already known to be in the same component are never paired.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from martworks.llm import crowds
from martworks.operators.combine import union_all
from martworks.operators.components import connected_components
from martworks.operators.skew import skew_join
from martworks.scratch import materialize

# Posting lists averaging more cross-component pairs per probe than this are compared blockwise.
MAX_PAIRS_PER_PROBE = 32
_POSTING_LIST_KEY = ("element", "length_partition")


def exact_threshold(similarity: float) -> Fraction:
    """Convert the similarity to its intended fraction, so rounding errors cannot affect a match."""
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    return Fraction(similarity).limit_denominator(1_000_000)


def deduplicate_sets(signatures_df: DataFrame, column: str) -> DataFrame:
    """Return one row per distinct non-empty set: ``digest``, its minimum ``id`` and ``column``.

    ``signatures_df`` must have each document's ``doc_id`` and its set's ``size`` and ``digest``.
    """
    valid_df = signatures_df.filter(col("doc_id").isNotNull() & (col("size") > 0))
    by_digest = valid_df.groupBy("digest")
    return materialize(
        by_digest.agg(F.min("doc_id").alias("id"), first(column).alias(column))
    )


def confirmed(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct pairs whose exact Jaccard similarity meets the threshold."""
    ordered_ids = (least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    joined_df = pairs = materialize(
        pairs.filter(col("a") != col("b")).select(*ordered_ids).distinct()
    )
    for side in ("a", "b"):
        side_df = sets.select(
            col("id").alias(side), col("elements").alias(f"set_{side}")
        )
        joined_df = skew_join(joined_df, side_df, [side], "inner", keyed_like=pairs)
    overlap = size(array_intersect("set_a", "set_b")).cast("long")
    total_size = size("set_a").cast("long") + size("set_b")
    numerator, denominator = threshold.as_integer_ratio()
    return joined_df.filter(
        overlap * (numerator + denominator) >= total_size * numerator
    ).select("a", "b")


def build_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: the elements that could be the rarest shared with a similar set.

    ``reach`` is the largest size of the other set for which this holds. Similar sets always fall
    in the same or an adjacent ``length_partition``.
    """
    elements_df = sets.select(
        "id",
        xxhash64("elements").alias("set"),
        size("elements").cast("long").alias("size"),
        "elements",
    ).withColumn("element", explode("elements"))
    elements_df = elements_df.drop("elements")
    shared_counts_df = elements_df.groupBy("element").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("id", "set").orderBy(desc("count"), "element")
    ranked_df = skew_join(
        elements_df, shared_counts_df, ["element"], "inner"
    ).withColumn("most_common", row_number().over(frequency_window).cast("long"))
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = expr(
        f"most_common * {numerator + denominator} div {numerator} - size"
    )
    partition = floor(log("size") / math.log(1.001 / threshold))
    entries_df = ranked_df.select(
        "id",
        "size",
        "element",
        partition.alias("length_partition"),
        max_match_size.alias("reach"),
    )
    return materialize(
        entries_df.filter(col("reach") * denominator >= col("size") * numerator)
    )


def pairs_with_list_heads(prefixes_df: DataFrame) -> DataFrame:
    """Pair each set with the head of each posting list it probes, which links most duplicates."""
    head = F.min(struct("other_id", "other_size", "other_reach")).alias("head")
    heads_df = (
        _build_prefix_index(prefixes_df)
        .groupBy(*_POSTING_LIST_KEY)
        .agg(head)
        .select(*_POSTING_LIST_KEY, "head.*")
    )
    return _select_candidate_pairs(
        skew_join(_build_probes(prefixes_df), heads_df, _POSTING_LIST_KEY, "inner")
    )


def completed(
    components_df: DataFrame,
    prefixes_df: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Find the missing edges among the sets in ``prefixes_df`` and merge their components."""
    prefixes_df = materialize(with_component(prefixes_df, components_df))
    index_df = _build_prefix_index(prefixes_df)
    joined_df = skew_join(
        _build_probes(prefixes_df),
        _summarize_postings(index_df, _POSTING_LIST_KEY),
        _POSTING_LIST_KEY,
        "inner",
    )
    probes_df = materialize(
        joined_df.filter(_passes_size_filter()).drop("other_size", "other_reach")
    )
    posting_lists_df = materialize(_find_multi_component_lists(probes_df))
    density_flags = {
        is_dense
        for (is_dense,) in posting_lists_df.select("is_crowded").distinct().collect()
    }

    def filter_probes(condition: str) -> DataFrame:
        return skew_join(
            probes_df, posting_lists_df.filter(condition), _POSTING_LIST_KEY, "semi"
        )

    edge_dfs, members_df = [], None
    if True in density_flags:
        members_df = _find_dense_group_members(filter_probes("is_crowded"))
        edge_dfs.append(crowds.find_spanning_edges(members_df, sets, threshold))
    if False in density_flags:
        pairs = _find_cross_component_pairs(filter_probes("NOT is_crowded"), index_df)
        edge_dfs.append(
            confirmed(_exclude_dense_group_pairs(pairs, members_df), sets, threshold)
        )
    if not edge_dfs or (edges_df := materialize(union_all(edge_dfs))).isEmpty():
        return components_df
    return connected_components(
        edges_df.union(components_df.select("node", "component"))
    )


def with_component(rows: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``id``, defaulting to the id for isolated nodes."""
    labelled_df = skew_join(rows, components_df.withColumnRenamed("node", "id"), ["id"])
    return labelled_df.withColumn("component", coalesce("component", "id"))


def assign_clusters(
    signatures_df: DataFrame, distinct_sets_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return ``doc_id, size, component_id, kept`` for each row of ``signatures_df``.

    ``distinct_sets_df`` is the result of calling ``deduplicate_sets`` on ``signatures_df``.
    """
    min_ids_df = components_df.groupBy("component").agg(F.min("node").alias("least"))
    canonical_df = skew_join(components_df, min_ids_df, ["component"]).selectExpr(
        "node", "least AS component"
    )
    digest_components_df = with_component(
        distinct_sets_df.select("id", "digest"), canonical_df
    ).drop("id")
    labelled_df = skew_join(
        signatures_df.select("doc_id", "size", "digest"),
        digest_components_df,
        ["digest"],
    )
    component = when(col("doc_id").isNotNull(), coalesce("component", "doc_id"))
    is_canonical = component.eqNullSafe(col("doc_id"))
    return labelled_df.select(
        "doc_id", "size", component.alias("component_id"), is_canonical.alias("kept")
    )


def _build_prefix_index(prefixes_df: DataFrame) -> DataFrame:
    """Index the shorter prefixes needed to find a set as the smaller side of a pair."""
    column_mapping = {
        name: f"other_{name}"
        for name in prefixes_df.columns
        if name not in _POSTING_LIST_KEY
    }
    return prefixes_df.filter(col("reach") >= col("size")).withColumnsRenamed(
        column_mapping
    )


def _build_probes(prefixes_df: DataFrame) -> DataFrame:
    """Emit each entry for its own and the previous partition; ``is_listed`` marks indexed ones."""
    exploded_df = prefixes_df.withColumn("step", explode(lit([0, 1])))
    probes_df = exploded_df.withColumn(
        "length_partition", expr("length_partition - step")
    )
    return probes_df.withColumn("is_listed", expr("step = 0 AND reach >= size")).drop(
        "step"
    )


def _summarize_postings(index_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Aggregate each group of postings to size bounds that admit any match of any member."""
    bounds = F.min("other_size").alias("other_size"), F.max("other_reach").alias(
        "other_reach"
    )
    return index_df.groupBy(*key).agg(*bounds)


def _find_multi_component_lists(probes_df: DataFrame) -> DataFrame:
    """Return posting lists probed by multiple components, flagging dense ones as ``is_crowded``."""
    counts_df = probes_df.groupBy(*_POSTING_LIST_KEY, "component").agg(
        count("*").cast("double").alias("probing"),
        count_if("is_listed").alias("listed"),
    )
    cross_pair_count = expr("sum(probing) * sum(listed) - sum(probing * listed)")
    posting_lists_df = counts_df.groupBy(*_POSTING_LIST_KEY).agg(
        count("*").alias("components"),
        (cross_pair_count > MAX_PAIRS_PER_PROBE * F.sum("probing")).alias("is_crowded"),
    )
    return posting_lists_df.filter(col("components") > 1)


def _find_cross_component_pairs(probes_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Join probes to per-component summaries first, then only to postings of other components."""
    component_key = [*_POSTING_LIST_KEY, "other_component"]
    joined_df = skew_join(
        probes_df,
        _summarize_postings(index_df, component_key),
        _POSTING_LIST_KEY,
        "inner",
    )
    cross_component_df = joined_df.filter(
        _passes_size_filter() & (col("component") != col("other_component"))
    )
    component_probes_df = materialize(
        cross_component_df.drop("other_size", "other_reach")
    )
    return _select_candidate_pairs(
        skew_join(
            component_probes_df, index_df, component_key, "inner", right_repeats=True
        )
    )


def _find_dense_group_members(probes_df: DataFrame) -> DataFrame:
    """Label each distinct probing set with its ``crowd``: sets linked by shared posting lists."""
    probes_df = materialize(probes_df)
    heads_df = probes_df.groupBy(*_POSTING_LIST_KEY).agg(F.min("id").alias("b"))
    groups_df = connected_components(
        skew_join(probes_df, heads_df, _POSTING_LIST_KEY).selectExpr("id AS a", "b")
    )
    members_df = probes_df.select("id", "size", "component").distinct()
    return materialize(
        members_df.join(groups_df.selectExpr("node AS id", "component AS crowd"), "id")
    )


def _passes_size_filter() -> Column:
    return expr("other_size <= least(size, reach) AND size <= other_reach")


def _select_candidate_pairs(joined_df: DataFrame) -> DataFrame:
    return joined_df.filter(_passes_size_filter()).selectExpr(
        "id AS a", "other_id AS b"
    )


def _exclude_dense_group_pairs(
    pairs: DataFrame, members_df: DataFrame | None
) -> DataFrame:
    """Drop pairs within the same dense group, since the blockwise comparison covers them."""
    if members_df is None:
        return pairs
    labelled_df = pairs = materialize(pairs.distinct())
    for side in ("a", "b"):
        side_df = members_df.selectExpr(f"id AS {side}", f"crowd AS crowd_{side}")
        labelled_df = skew_join(labelled_df, side_df, [side], keyed_like=pairs)
    return labelled_df.filter("(crowd_a = crowd_b) IS NOT TRUE").select("a", "b")
