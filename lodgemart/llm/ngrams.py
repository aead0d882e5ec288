"""Hashed TF-IDF vectors of character n-grams."""

import sys
import unicodedata
from functools import cache

import numpy as np

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
LONGEST_NGRAM = 3

_SLICE_CHARS = 1 << 20
# A prime near 2^32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(2654435761)


@cache
def _word_character_mask() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((category[0] in "LM" for category in categories), bool)


def has_letter(text: str | None) -> bool:
    """Return whether the text contains a letter in any script."""
    return any(map(str.isalpha, text or ""))


def _spelling(text: str) -> np.ndarray:
    """Return the lowercased words as code points, with a zero before, between and after them."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    in_word = _word_character_mask().take(codes)
    return (codes * in_word)[in_word | np.concatenate([[True], in_word[:-1]])]


def _hash_ngrams(codes: np.ndarray, first: int) -> np.ndarray:
    """Return the feature indices of the n-grams that start in the slice at offset ``first``."""
    codes = codes[first : first + _SLICE_CHARS + LONGEST_NGRAM - 1] + np.uint32(1)
    state, hashes = np.zeros_like(codes), []
    for offset in range(min(LONGEST_NGRAM, len(codes))):
        state = (state[: len(codes) - offset] + codes[offset:]) * _MULTIPLIER
        hashes.append(state[:_SLICE_CHARS])
    return np.concatenate(hashes) >> (32 - FEATURE_BITS)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices of the full text and their counts."""
    codes = _spelling(text)
    if len(codes) <= _SLICE_CHARS:
        return np.unique(_hash_ngrams(codes, 0), return_counts=True)
    starts = range(0, len(codes), _SLICE_CHARS)
    counts = sum(
        np.bincount(_hash_ngrams(codes, start), minlength=FEATURES) for start in starts
    )
    features = np.flatnonzero(counts)
    return features, counts[features]


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature indices and L2-normalised TF-IDF weights, using sublinear TF."""
    features, counts = ngram_counts(text)
    values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    return features, values / np.sqrt(values @ values)
