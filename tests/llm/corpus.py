"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from martworks.operators.combine import create_literal_df

SYLLABLES = {
    "en": "th er an ing ed on st ly wh ou".split(),
    "de": "sch ung ei en ge keit ü ber au ch".split(),
    "ru": "ст но ов ка при ть ен ра ый до".split(),
}
STOP_WORDS = {
    "en": ["the", "of", "and"],
    "de": ["der", "und", "mit"],
    "ru": ["и", "на", "что"],
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "123 !?",
    "\0",
    "\U0001f600",
    "x" * 100_000,
    "word " * 50_000,
)


def generate_prose(seed: int, n_words: int, language: str = "en") -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(STOP_WORDS[language])
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` random words with placeholders drawn from a small set."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def generate_duplicate_clusters(seed: int) -> list[str]:
    """Generate exact duplicates, near-duplicate chains, and texts sharing only a long prefix."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(8):
        members = [generate_prose(seed * 100 + cluster_id, rng.randint(40, 160))]
        for _ in range(20):
            members.append(
                replace_random_words(
                    rng.choice(members), rng.randint(0, 4), rng.random()
                )
            )
        texts += rng.sample(members, 15)
    texts += [
        f"{generate_prose(-1, 80)} {generate_prose(1000 + n, 4 + n)}" for n in range(20)
    ]
    rng.shuffle(texts)
    return texts


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_literal_df(spark, enumerate(texts), "doc_id long, text string")


def column(df: DataFrame, name: str, order_by: str = "doc_id") -> list:
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def brute_force_cluster_ids(
    sets: Sequence[set], similarity: float
) -> Mapping[int, int]:
    """Cluster by all-pairs Jaccard similarity and map each index to its cluster's lowest index."""
    labels, threshold = list(range(len(sets))), Fraction(str(similarity))
    for (a, first), (b, second) in itertools.combinations(enumerate(sets), 2):
        if first and len(first & second) >= threshold * len(first | second):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return dict(enumerate(labels))
