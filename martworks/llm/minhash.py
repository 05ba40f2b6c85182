"""Near-duplicate detection using one-permutation MinHash.

1. Hash each shingle once into a bin and keep each bin's minimum. Fill empty bins by optimal
   densification (Shrivastava, ICML 2017), then hash each band of bins to an LSH bucket.
2. Deduplicate documents with identical shingle sets, keeping one representative.
3. Build a star graph per bucket and compare each document with the centre it shares the most
   buckets with, giving fewer candidate pairs than documents. Verify each pair on the full
   shingle sets.
4. Star graphs miss edges between members that are not both linked to a centre. Recover these with
   an exact similarity join on the members of buckets that still span multiple components.

Every similar pair that shares a bucket therefore ends up connected. The band width is chosen so
that a pair exactly at the threshold shares no bucket with probability below 1 in 100,000.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    first,
    min_by,
    struct,
)

from martworks.llm import set_links
from martworks.llm.tasks import as_bytes, row_udf, with_fields
from martworks.llm.words import hash_ngrams, sorted_unique, hash_words
from martworks.operators.components import connected_components
from martworks.operators.pruning import prefilter_by_keys
from martworks.operators.skew import skew_join
from martworks.scratch import materialize

BINS = 256
MAX_FALSE_NEGATIVE_RATE = 1e-5
# Maximum number of ids to broadcast when filtering documents, which avoids shuffling the texts.
MAX_BROADCAST_IDS_SETTING = "spark.martworks.maxBroadcastIds"
DEFAULT_MAX_BROADCAST_IDS = 2_000_000


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct 64-bit hashes of ``width``-word shingles (one if the text is shorter)."""
    word_hashes = hash_words(text.lower().split())
    width = max(1, min(width, len(word_hashes)))
    n_shingles = len(word_hashes) - width + 1
    return sorted_unique(
        hash_ngrams(word_hashes[i : i + n_shingles] for i in range(width))
    )


def choose_band_width(threshold: Fraction) -> int:
    """Return the widest band within ``MAX_FALSE_NEGATIVE_RATE``, to minimize false positives."""
    similarity = float(threshold)
    miss_rates = {
        bins: (1 - similarity**bins) ** (BINS // bins) for bins in range(1, BINS + 1)
    }
    return max(
        (bins for bins, rate in miss_rates.items() if rate <= MAX_FALSE_NEGATIVE_RATE),
        default=1,
    )


class MinHashSketcher:
    """Computes the MinHash sketch and LSH buckets of a sorted set of hashes."""

    def __init__(self, threshold: Fraction, seed: int = 0):
        self._width = choose_band_width(threshold)
        self._bands = np.arange(BINS // self._width, dtype=np.uint64)
        self._bin_starts = np.arange(BINS, dtype=np.uint64) * np.uint64(2**64 // BINS)
        # Random probe order for densification: entry (i, j) is the attempt at which bin i probes j.
        probe_ranks = np.random.default_rng(seed).random((BINS, BINS)).argsort(axis=1)
        self._attempts = probe_ranks.astype(np.min_scalar_type(BINS - 1))

    def sketch(self, hashes: np.ndarray) -> np.ndarray:
        """Return each bin's minimum hash. Empty bins copy the first filled bin they probe."""
        min_idx = hashes.searchsorted(self._bin_starts)
        is_filled = min_idx < np.append(min_idx[1:], len(hashes))
        empty = np.flatnonzero(~is_filled)
        filled = np.flatnonzero(is_filled)
        min_idx[empty] = min_idx[
            filled[self._attempts[empty].take(filled, axis=1).argmin(axis=1)]
        ]
        return hashes[min_idx]

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per band, or an empty array for an empty set."""
        if not len(hashes):
            return np.empty(0, np.int64)
        bands = self.sketch(hashes)[: len(self._bands) * self._width].reshape(
            self._width, -1
        )
        return hash_ngrams([self._bands, *bands]).view(np.int64)


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on whitespace, with A-Z lowercased. Each document is represented by its set of
    distinct shingles; a text shorter than ``shingle_words`` forms a single shingle. Documents are
    linked if their Jaccard similarity is at least ``similarity``. ``component_id`` is the smallest
    id in the connected component, and that document is marked ``kept``.

    Texts that are null or have no words are never linked. Neither are rows with a null id, which
    are kept with a null component. Rows that share an id are each returned and evaluated on their
    own text. Other columns are ignored, and empty input gives empty output.
    """
    threshold = set_links.exact_threshold(similarity)
    sketcher = MinHashSketcher(threshold)
    texts = docs.select("doc_id", as_bytes("text").alias("text"))

    def compute_signature(text: bytes) -> tuple:
        hashes = hash_shingles(text, shingle_words)
        return len(hashes), xxhash.xxh3_128_digest(hashes), sketcher.buckets(hashes)

    signature_udf = row_udf(
        compute_signature, "size long, digest binary, buckets array<long>"
    )
    signatures = materialize(with_fields(texts, signature_udf("text")).drop("text"))
    distinct_sets = set_links.deduplicate_sets(signatures, "buckets")
    star_edges = _build_star_edges(
        distinct_sets.select("id", explode("buckets").alias("bucket"))
    )

    # Full shingle sets are larger than their texts, so recompute them for the candidates only.
    shingle_udf = row_udf(
        lambda text: hash_shingles(text, shingle_words).view(np.int64), "array<long>"
    )
    candidate_ids = star_edges.select(
        explode(array("id", "centre")).alias("doc_id")
    ).distinct()
    candidates = _filter_by_ids(texts, materialize(candidate_ids), "semi")
    sets = materialize(
        candidates.select("doc_id", shingle_udf("text")).toDF("id", "elements")
    )

    pairs = star_edges.filter("is_compared").selectExpr("id AS a", "centre AS b")
    components = connected_components(set_links.confirmed(pairs, sets, threshold))
    unresolved_ids = materialize(_find_unresolved_members(star_edges, components))
    if not unresolved_ids.isEmpty():
        sets = materialize(_filter_by_ids(sets, unresolved_ids, "semi"))
        prefixes = set_links.build_prefixes(sets, threshold)
        components = set_links.completed(components, prefixes, sets, threshold)
    clusters = set_links.assign_clusters(signatures, distinct_sets, components)
    return clusters.withColumnRenamed("size", "n_shingles")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the rows, unchanged, whose ids ``cluster_near_duplicates`` marks as kept.

    Rows with the same id and text are deduplicated. All rows with a null id are kept.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, similarity).dropna(
        subset="doc_id"
    )
    by_id = clusters.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    duplicates = materialize(by_id.filter(~col("kept") | (col("rows") > 1)))
    unique_docs = _filter_by_ids(docs, duplicates.select("doc_id"), "anti")
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        _filter_by_ids(docs, repeated_ids, "semi").dropDuplicates(["doc_id", "text"])
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Return ``bucket, id, centre, is_compared`` for every bucket member except the centre.

    The centre is the member with the most collisions across all its buckets. It is the most
    representative of a group of duplicates and usually the same in every band, so the star graphs
    overlap.
    """
    sizes = members.groupBy("bucket").count().filter(col("count") > 1)
    collisions = F.sum("count").over(Window.partitionBy("id")).alias("met")
    shared = materialize(
        skew_join(members, sizes, ["bucket"], "inner").select(
            "bucket", "id", collisions
        )
    )
    centre = min_by("id", struct(-col("met"), "id")).alias("centre")
    with_centre = skew_join(
        shared, shared.groupBy("bucket").agg(centre), ["bucket"], "inner"
    )
    n_shared = count("*").over(Window.partitionBy("id", "centre"))
    edges = (
        with_centre.filter("id != centre")
        .repartition("id")
        .withColumn("together", n_shared)
    )
    nearest = first("centre").over(
        Window.partitionBy("id").orderBy(desc("together"), "centre")
    )
    is_compared = (col("centre") == nearest).alias("is_compared")
    return materialize(edges.select("bucket", "id", "centre", is_compared))


def _find_unresolved_members(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ids in buckets that may contain a pair that is neither compared nor connected."""
    members = star_edges.selectExpr(
        "bucket", "explode(if(is_compared, array(id), array(id, centre))) AS id"
    )
    by_bucket = set_links.with_component(members, components).groupBy("bucket")
    mixed = by_bucket.agg(
        (F.min("component") != F.max("component")).alias("mixed")
    ).filter("mixed")
    return skew_join(members, mixed, ["bucket"], "semi").select("id").distinct()


def _filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join large rows against a materialized, single-column DataFrame of ids."""
    (join_key,) = ids.columns
    packed = df.select(join_key, struct("*").alias("row"))
    limit = df.sparkSession.conf.get(
        MAX_BROADCAST_IDS_SETTING, str(DEFAULT_MAX_BROADCAST_IDS)
    )
    if ids.count() <= int(limit):
        return packed.join(broadcast(ids), join_key, how).select("row.*")
    prefiltered = (
        prefilter_by_keys(packed, ids, [join_key]) if how == "semi" else packed
    )
    return skew_join(prefiltered, ids, [join_key], how, keyed_like=packed).select(
        "row.*"
    )
