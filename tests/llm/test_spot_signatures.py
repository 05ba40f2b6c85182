import pytest
from pyspark.sql.functions import lit

from martworks.llm.spot_signatures import (
    COMMON_WORDS,
    SpotSigner,
    fingerprint,
    cluster_by_fingerprint,
    jaccard_similarity,
)
from martworks.operators.combine import create_literal_df
from tests.llm.corpus import (
    column,
    documents,
    replace_random_words,
    generate_duplicate_clusters,
    brute_force_cluster_ids,
    generate_prose,
)


def spots(text: str, chain: int = 2, distance: int = 1) -> set[tuple]:
    words = text.split()
    return {
        (
            word,
            *[w for w in words[i:] if w not in COMMON_WORDS][distance - 1 :: distance][
                :chain
            ],
        )
        for i, word in enumerate(words)
        if word in COMMON_WORDS
    }


def compute_similarities(spark, pairs, signer=None, at_least=0.0) -> list[float]:
    pairs_df = create_literal_df(
        spark, ((n, *p) for n, p in enumerate(pairs)), "n int, a string, b string"
    )
    fingerprints_df = pairs_df.select(
        "n", *(fingerprint(name, signer).alias(name) for name in "ab")
    )
    return column(
        fingerprints_df.withColumn("alike", jaccard_similarity("a", "b", at_least)),
        "alike",
        "n",
    )


@pytest.mark.parametrize(("chain", "distance"), [(2, 1), (3, 2)])
def test_similarity_matches_jaccard_of_spot_signatures(spark, chain, distance):
    pairs = [
        (generate_prose(n, 120), replace_random_words(generate_prose(n, 120), 3 * n, n))
        for n in range(12)
    ]
    signature_sets = [[spots(text, chain, distance) for text in pair] for pair in pairs]
    actual = compute_similarities(
        spark, pairs, SpotSigner(chain=chain, distance=distance)
    )
    assert actual == pytest.approx([len(a & b) / len(a | b) for a, b in signature_sets])


def test_similarity_of_equivalent_unrelated_and_near_duplicate_texts(spark):
    text = generate_prose(1, 80) + " last words"
    long_text = generate_prose(2, 100_000)
    equivalent = [
        (text, f"Home | News | Login\n{text.upper()}!"),
        (None, " "),
        ("***", "***"),
    ]
    unrelated = [
        (text, ""),
        (generate_prose(3, 40, "ru"), generate_prose(4, 40, "ru")),
        ("***", "???"),
    ]
    actual = compute_similarities(
        spark, [*equivalent, *unrelated, (long_text, f"{long_text} the new ending")]
    )
    assert actual[:-1] == [1, 1, 1, 0, 0, 0] and 0.999 < actual[-1] < 1


def test_length_filter_prunes_fingerprint_pairs(spark):
    pairs = [
        (generate_prose(1, 100), generate_prose(1, 200)),
        (generate_prose(1, 190), generate_prose(1, 200)),
    ]
    unpruned = compute_similarities(spark, pairs)
    pruned = compute_similarities(spark, pairs, at_least=0.8)
    assert unpruned[0] > 0.3 and pruned == [0, unpruned[1]]


@pytest.mark.parametrize("similarity", [0.6, 0.9])
def test_clusters_match_brute_force(spark, similarity):
    texts = [*generate_duplicate_clusters(1), "", ""]
    docs_df = documents(spark, texts).withColumn("elements", lit("another column"))
    clusters_df = cluster_by_fingerprint(docs_df, similarity).select(
        "doc_id", "component_id"
    )
    assert dict(clusters_df.collect()) == brute_force_cluster_ids(
        list(map(spots, texts)), similarity
    )


def test_empty_input_produces_no_clusters(spark):
    assert cluster_by_fingerprint(documents(spark, [])).isEmpty()


def test_item_list_remains_similar_after_appending_short_prose(spark):
    items = " | ".join(f"item{n}" for n in range(200))
    assert (
        compute_similarities(spark, [(items, f"{items} {generate_prose(1, 30)}")])[0]
        > 0.8
    )
