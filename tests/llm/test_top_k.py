import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from martworks.llm import top_k as search
from martworks.llm.top_k import Postings, Shard, quantize, top_k
from martworks.operators.combine import create_literal_df
from tests.compare import assert_same_rows
from tests.plans import get_physical_plan

VECTORS_SCHEMA = "id long, terms array<long>, weights array<long>"


def generate_sparse_vectors(count: int, seed: int, min_weight: int = -4) -> list[tuple]:
    """Generate sparse vectors with few terms and small weights, so that many scores tie."""
    rng = random.Random(seed)
    term_lists = (rng.sample(range(12), rng.randint(0, 6)) for _ in range(count))
    return [
        (n, terms, [rng.randint(min_weight, 4) for _ in terms])
        for n, terms in enumerate(term_lists)
    ]


def brute_force_top_k(
    query: tuple, vectors: list[tuple], k: int
) -> list[tuple[int, int]]:
    query_weights = Counter()
    for term, query_weight in zip(*query[1:]):
        query_weights[term] += query_weight
    scored = (
        (
            vector_id,
            sum(query_weights[term] * weight for term, weight in zip(terms, weights)),
        )
        for vector_id, terms, weights in vectors
        if vector_id != query[0]
    )
    return sorted(scored, key=lambda hit: (-hit[1], hit[0]))[:k]


def build_shard(vectors: list[tuple]) -> Shard:
    return Shard(
        pa.table(list(map(list, zip(*vectors))), names=["id", "terms", "weights"])
    )


@pytest.mark.parametrize("k", [1, 5, 250, 400])
@pytest.mark.parametrize("least", [-4, 1])
def test_shard_search_matches_brute_force(monkeypatch, k, least):
    monkeypatch.setattr(search, "FIRST_SEGMENT_ROWS", 4)
    vectors = generate_sparse_vectors(300, 1, least)
    shard = build_shard(vectors[::-1])
    for query in generate_sparse_vectors(80, 2):
        actual = list(shard.best(list(zip(*query[1:])), k, query[0]))
        assert actual == brute_force_top_k(query, vectors, k)


def test_duplicate_term_weights_are_summed(monkeypatch):
    monkeypatch.setattr(search, "FIRST_SEGMENT_ROWS", 4)
    vectors = [
        (n, [term % 3 for term in terms], weights)
        for n, terms, weights in generate_sparse_vectors(300, 4)
    ]
    shard = build_shard(vectors)
    for query in vectors[:80]:
        actual = list(shard.best(list(zip(*query[1:])), 5, query[0]))
        assert actual == brute_force_top_k(query, vectors, 5)
    with pytest.raises(OverflowError, match="too large for 64-bit scores"):
        build_shard([(0, [7] * 4, [2**62] * 4)])


def test_frequent_low_weight_term_is_probed_only_for_competitive_rows(monkeypatch):
    vectors = [
        (n, [0, 1], [1, 9 + n]) if n % 500 == 0 else (n, [0], [1]) for n in range(3000)
    ]
    probed, original_probe = [], Postings.probe
    monkeypatch.setattr(
        Postings,
        "probe",
        lambda self, rows: probed.extend(rows) or original_probe(self, rows),
    )
    assert list(build_shard(vectors).best([(0, 1), (1, 1)], 2, None)) == [
        (2500, 2510),
        (2000, 2010),
    ]
    assert len(probed) == 3


def test_results_merged_across_shards_and_blocks_match_brute_force(spark):
    vectors = generate_sparse_vectors(150, 3) + [
        (n, [1, 2], [4, 4]) for n in range(150, 220)
    ]
    df = create_literal_df(spark, vectors + vectors[:30], VECTORS_SCHEMA)
    actual_df = top_k(
        df.filter("id % 10 = 0"), df, 5, True, shard_rows=60, block_rows=12
    )
    expected = [
        (query[0], rank, *hit)
        for query in vectors[::10]
        for rank, hit in enumerate(brute_force_top_k(query, vectors, 5), 1)
    ]
    assert_same_rows(actual_df, expected)
    assert "Broadcast" not in get_physical_plan(actual_df)


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    dense_vectors = [
        *enumerate([[1.0, -0.001], [0.5], [], *invalid_vectors]),
        (None, [9.0, 9.0]),
    ]
    df = create_literal_df(spark, dense_vectors, "vec_id long, embedding array<float>")
    vectors_df = quantize(
        df.selectExpr("*", "'x' AS id", "'y' AS score"), "vec_id", "embedding"
    )
    actual_df = top_k(vectors_df.filter("id = 0"), vectors_df, 5)
    assert_same_rows(
        actual_df, [(0, 1, 0, 256 * 256 + 1), (0, 2, 1, 256 * 128), (0, 3, 2, 0)]
    )
    assert top_k(vectors_df, vectors_df.limit(0), 5).isEmpty()
    assert top_k(vectors_df.limit(0), vectors_df, 5).isEmpty()


def test_score_overflow_raises(spark):
    df = create_literal_df(spark, [(0, [0], [2**40])], VECTORS_SCHEMA)
    with pytest.raises(PythonException, match="too large for 64-bit scores"):
        top_k(df, df, 1).collect()
