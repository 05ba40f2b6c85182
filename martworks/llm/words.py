"""Helpers for word tokenization and for hashing words and n-grams."""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, translate

# Matches a whitespace-delimited word, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# For ``bytes.translate``: lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes_by_position: Iterable[np.ndarray]) -> np.ndarray:
    """Hash a batch of n-grams, given one array of word hashes per position in the n-gram."""
    hashes, *remaining = hashes_by_position
    for word_hashes in remaining:
        hashes = hashes * _HASH_MULTIPLIER
        hashes = (hashes ^ (hashes >> np.uint64(32))) + word_hashes
    return hashes


def sorted_unique(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
