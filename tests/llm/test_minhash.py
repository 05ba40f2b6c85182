from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit

from martworks.llm import crowds, minhash, set_links
from martworks.llm.minhash import (
    MinHashSketcher,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from martworks.operators.combine import create_literal_df
from martworks.session import using
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_duplicate_clusters,
    brute_force_cluster_ids,
    generate_prose,
)
from tests.settings import LARGE_TABLE_SETTINGS

NO_BROADCASTS = LARGE_TABLE_SETTINGS | {minhash.MAX_BROADCAST_IDS_SETTING: "-1"}


def shingles(text: str, width: int) -> set[tuple]:
    words = text.split()
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


@pytest.mark.parametrize("size", [12, 120, 6000])
def test_matching_bins_estimate_jaccard_similarity_even_when_most_are_empty(size):
    sketcher = MinHashSketcher(Fraction(4, 5))
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(200):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        first = np.sort(hashes[: -size // 4])
        second = np.sort(hashes[size // 4 :])
        estimates.append(np.mean(sketcher.sketch(first) == sketcher.sketch(second)))
    assert (
        np.mean(estimates) == pytest.approx(0.5, abs=0.01) and np.std(estimates) < 0.05
    )


@pytest.mark.parametrize("size", [20, 400])
def test_pairs_at_threshold_share_lsh_bucket(size):
    sketcher = MinHashSketcher(Fraction(17, 20))
    rng = np.random.default_rng(1)
    for _ in range(1000):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        full_set = np.sort(hashes)
        subset = np.sort(hashes[: size * 17 // 20])
        assert (sketcher.buckets(full_set) == sketcher.buckets(subset)).any()


@pytest.mark.parametrize(
    ("width", "similarity", "settings"), [(3, 0.85, {}), (5, 0.8, NO_BROADCASTS)]
)
def test_clusters_match_brute_force(spark, width, similarity, settings):
    texts = generate_duplicate_clusters(width)
    shingle_sets = [shingles(text, width) for text in texts]
    expected_ids = brute_force_cluster_ids(shingle_sets, similarity)
    with using(spark, settings):
        result_df = cluster_near_duplicates(documents(spark, texts), width, similarity)
        assert_same_rows(
            result_df,
            [
                (n, len(shingle_sets[n]), cluster_id, cluster_id == n)
                for n, cluster_id in expected_ids.items()
            ],
        )


def test_finds_edges_missed_by_star_pairing(spark, monkeypatch):
    monkeypatch.setattr(MinHashSketcher, "buckets", lambda sketcher, hashes: [0])
    texts = generate_duplicate_clusters(7)
    result_df = cluster_near_duplicates(documents(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert dict(result_df.collect()) == brute_force_cluster_ids(
        [shingles(text, 5) for text in texts], 0.8
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of distinct candidate pairs in each exact set comparison pass."""
    counts = []
    original_confirmed = set_links.confirmed

    def confirmed_spy(pairs, *args):
        counts.append(pairs.distinct().count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(set_links, "confirmed", confirmed_spy)
    return counts


def test_large_groups_need_about_one_comparison_per_distinct_text(spark, compared):
    base_text = generate_prose(1, 200)
    shared_prefix = generate_prose(2, 100)
    texts = [base_text] * 500 + [
        replace_random_words(base_text, 2, n) for n in range(500)
    ]
    texts += [f"{shared_prefix} {generate_prose(10 + n, 25)}" for n in range(500)]
    assert (
        cluster_near_duplicates(documents(spark, texts)).filter("kept").count() == 501
    )
    assert sum(compared) <= 1000


def test_large_group_just_below_threshold_clusters_exactly_without_pair_explosion(
    spark, compared, monkeypatch
):
    monkeypatch.setattr(crowds, "BLOCK_SETS", 150)
    monkeypatch.setattr(crowds, "ELEMENTS_AT_A_TIME", 100)
    texts = [replace_random_words(generate_prose(n % 2, 120), 3, n) for n in range(900)]
    expected_ids = brute_force_cluster_ids([shingles(text, 3) for text in texts], 0.85)
    result_df = cluster_near_duplicates(documents(spark, texts), 3, 0.85)
    assert dict(result_df.select("doc_id", "component_id").collect()) == expected_ids
    assert 100 < len(set(expected_ids.values())) < 800 and sum(compared) < 5 * len(
        texts
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(22)]
    long_text = generate_prose(3, 100_000)
    rows = [
        (0, " ".join(words), 0),
        (1, " ".join(words[:19]), 0),
        (2, " ".join(words[4:]), 2),
        (3, None, 3),
        (4, " \n", 4),
        (5, "Two\x0bWORDS", 5),
        (6, "two words", 5),
        (6, "two words", 5),
        (7, "two\N{NO-BREAK SPACE}words", 7),
        (8, "É", 8),
        (9, "é", 9),
        (None, "two words", None),
        (-(2**63), long_text, -(2**63)),
        (2**63 - 1, replace_random_words(long_text, 50, 0), -(2**63)),
    ]
    docs_df = create_literal_df(spark, rows, "doc_id long, text string, digest long")
    result_df = cluster_near_duplicates(docs_df, 3, 0.85).drop("n_shingles")
    assert_same_rows(
        result_df,
        [(doc_id, cluster_id, doc_id == cluster_id) for doc_id, _, cluster_id in rows],
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_prose(4, 100)
    expected_rows = [(1, text, "a"), (3, None, "c"), (4, None, "d"), (None, text, "e")]
    duplicate_rows = [
        (1, text, "a"),
        (2, replace_random_words(text, 1, 0), "b"),
        (5, text, "f"),
        (5, text, "f"),
    ]
    docs_df = create_literal_df(
        spark, expected_rows + duplicate_rows, "doc_id long, text string, kept string"
    )
    result_df = drop_near_duplicates(docs_df.withColumn("row", lit(7)))
    assert result_df.columns == ["doc_id", "text", "kept", "row"]
    assert_same_rows(result_df, [(*row, 7) for row in expected_rows])


def test_rejects_out_of_range_similarity(spark):
    with pytest.raises(ValueError, match="above 0 and at most 1"):
        cluster_near_duplicates(documents(spark, []), similarity=0)
