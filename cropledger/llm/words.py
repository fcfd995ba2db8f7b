"""Hash words and word n-grams. Words are the tokens ``bytes.split`` produces from UTF-8 text."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
from xxhash import xxh3_64_intdigest

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Collection[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(words: list[bytes], width: int) -> np.ndarray:
    """Return a 64-bit hash of each ``width``-word n-gram, or an empty array if too few words."""
    word_hashes = hash_words(words)
    num_ngrams = max(0, len(words) - width + 1)
    hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, width):
        hashes *= HASH_MULTIPLIER
        hashes ^= word_hashes[offset : offset + num_ngrams]
    return hashes
