"""Shingle sets and their min-max hash signatures (Ji et al., "Min-max hash for Jaccard similarity", 2013)."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latecast.llm.arrays import (
    SpanHasher,
    lengths_to_bounds,
    flatten_bytes,
    hash_words,
    mix_hashes,
    expand_ranges,
    find_run_bounds,
    split_on_whitespace,
)

_SHINGLES_PER_STEP = 512


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, with A-Z lowercased.

    A text with fewer than ``shingle_words`` words is a single shingle, and a text without words has no shingles.
    """
    data, byte_bounds = flatten_bytes(pc.ascii_lower(texts))
    words = split_on_whitespace(data, byte_bounds)
    n_words = np.diff(words.bounds)
    widths = np.minimum(n_words, shingle_words)
    counts = n_words - widths + (n_words > 0)
    starts = expand_ranges(words.bounds[:-1], counts)
    word_hashes = hash_words(data, words)
    shingles = SpanHasher(word_hashes).spans(starts, starts + np.repeat(widths, counts))
    bounds = lengths_to_bounds(counts)
    sorted_hashes = (
        np.sort(shingles[start:stop]) for start, stop in zip(bounds, bounds[1:])
    )
    return [hashes[find_run_bounds(hashes)[:-1]] for hashes in sorted_hashes]


class MinMaxBands:
    """LSH banding in which sets with a Jaccard similarity of at least ``threshold`` are likely to share a band key.

    Under a permutation, the minima and the maxima of two sets each collide with a probability equal to the similarity,
    so each permutation yields two signature values. The number of bands is chosen so that the false negative rate for
    a pair exactly at the threshold is at most ``miss_rate``.
    """

    def __init__(
        self,
        threshold: float,
        miss_rate: float,
        permutations_per_band: int = 3,
        seed: int = 0,
    ):
        collision_prob = threshold ** (2 * permutations_per_band)
        self.bands = (
            math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )
        rng = np.random.default_rng(seed)
        self._multipliers = (
            rng.integers(
                2**32, size=(self.bands * permutations_per_band, 1), dtype=np.uint32
            )
            | 1
        )
        self._key_weights = (
            rng.integers(
                2**64, size=(2, self.bands, permutations_per_band), dtype=np.uint64
            )
            | 1
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return a row of minima and a row of maxima. Multiplying by an odd number permutes the 32-bit values."""
        values = shingles.astype(np.uint32)
        extrema = np.zeros((2, len(self._multipliers)), np.uint32)
        minima, maxima = extrema
        minima -= np.uint32(1)
        for start in range(0, len(values), _SHINGLES_PER_STEP):
            permuted = self._multipliers * values[start : start + _SHINGLES_PER_STEP]
            np.minimum(minima, permuted.min(axis=1), out=minima)
            np.maximum(maxima, permuted.max(axis=1), out=maxima)
        return extrema

    def keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of band keys per shingle set."""
        signatures = np.array([self.signature(shingles) for shingles in sets]).reshape(
            -1, *self._key_weights.shape
        )
        return mix_hashes((signatures * self._key_weights).sum(axis=(1, 3))).view(
            np.int64
        )
