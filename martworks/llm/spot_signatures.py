"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, SIGIR 2008).

Stopwords are frequent in prose but rare in menus and lists. Each one anchors a signature made of
the stopword and a chain of the content words that follow it. A fingerprint is the set of a text's
signatures, and texts are compared by the Jaccard similarity of their fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    col,
    greatest,
    least,
    md5,
    size,
    unhex,
    when,
)

from martworks.llm import set_links
from martworks.llm.tasks import row_udf
from martworks.llm.words import (
    NORMALIZATION_TABLE,
    hash_ngrams,
    sorted_unique,
    hash_words,
)
from martworks.operators.components import connected_components
from martworks.scratch import materialize

# English, German, French and Spanish stopwords: articles, forms of "to be" and common particles.
COMMON_WORDS = """
    a an the is are was were be has have of to in and that it for on with as by this
    der die das den dem des ein eine ist sind war und zu von mit auf für im nicht sich
    le la les un une du de est sont et en que qui dans pour par sur avec au pas
    el los las una del es son y por con para se su al lo no
""".split()
# Every word is an anchor in a text with too few stopwords, or in a long run without any, so that
# other languages, code and tables also get fingerprints.
MIN_COMMON_WORDS = 3
MAX_IGNORED_RUN_LENGTH = 32


class SpotSigner:
    """Builds signatures of ``chain`` content words, using every ``distance``-th after an anchor."""

    def __init__(
        self, stopwords: Iterable[str] = COMMON_WORDS, chain: int = 2, distance: int = 1
    ):
        self._common = frozenset(word.encode().lower() for word in stopwords)
        self._steps = range(distance - 1, chain * distance, distance)

    def __call__(self, text: bytes | None) -> np.ndarray:
        """Return the sorted, distinct 64-bit signatures of the full text."""
        text = text or b""
        words = text.translate(NORMALIZATION_TABLE).split() or text.split()
        hashes = hash_words(words)
        is_stopword = np.frombuffer(bytes(map(self._common.__contains__, words)), bool)
        run_ids = is_stopword.cumsum()
        is_long_run = np.bincount(run_ids) > MAX_IGNORED_RUN_LENGTH
        anchors = np.flatnonzero(
            is_stopword | is_long_run[run_ids] | (len(is_long_run) <= MIN_COMMON_WORDS)
        )
        chain_starts = anchors + 1 - run_ids[anchors]
        # Chains that run past the end of the text are zero-padded.
        content_hashes = np.append(hashes[~is_stopword], np.uint64(0))
        chains = (
            content_hashes.take(chain_starts + step, mode="clip")
            for step in self._steps
        )
        return sorted_unique(hash_ngrams([hashes[anchors], *chains]).view(np.int64))


def fingerprint(text: Column | str, signer: SpotSigner | None = None) -> Column:
    """Fingerprint a full text (string or UTF-8 bytes) as a sorted array; empty if null or blank.

    ASCII case is ignored, as is ASCII punctuation unless the text contains nothing else.
    """
    column = col(text) if isinstance(text, str) else text
    return row_udf(signer or SpotSigner(), "array<long>")(column.cast("binary"))


def jaccard_similarity(
    left: Column | str, right: Column | str, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty.

    Short-circuits to 0 if the sizes alone show that the similarity is below ``threshold``.
    """
    sizes = size(left), size(right)
    total_size = sizes[0] + sizes[1]
    jaccard = total_size / size(array_union(left, right)) - 1
    fails_size_filter = least(*sizes) / greatest(*sizes) < threshold
    return when(total_size == 0, 1.0).when(fails_size_filter, 0.0).otherwise(jaccard)


def cluster_by_fingerprint(
    docs_df: DataFrame, similarity: float = 0.8, signer: SpotSigner | None = None
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id, n_signatures, component_id, kept`` per row.

    Documents match if their fingerprint similarity is at least ``similarity``, with no false
    negatives. Fingerprints are partitioned by length and only compared with those in the same or an
    adjacent partition that share a rare signature. ``component_id`` is the minimum id in the
    connected component.

    Null or blank texts match nothing. Rows with a null id also match nothing and are kept with a
    null component. Rows with duplicate ids are all returned, each evaluated on its own text. Other
    columns are ignored, and empty input yields empty output.
    """
    threshold = set_links.exact_threshold(similarity)
    digest = unhex(md5(col("elements").cast("string")))
    signatures_df = docs_df.select(
        "doc_id", fingerprint("text", signer).alias("elements")
    )
    signatures_df = materialize(
        signatures_df.withColumns({"size": size("elements"), "digest": digest})
    )
    sets_df = set_links.deduplicate_sets(signatures_df, "elements")
    prefixes_df = set_links.build_prefixes(sets_df, threshold)
    edges_df = set_links.confirmed(
        set_links.pairs_with_list_heads(prefixes_df), sets_df, threshold
    )
    components_df = set_links.completed(
        connected_components(edges_df), prefixes_df, sets_df, threshold
    )
    return set_links.assign_clusters(
        signatures_df, sets_df, components_df
    ).withColumnRenamed("size", "n_signatures")
