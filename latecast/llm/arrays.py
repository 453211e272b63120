"""NumPy views of Arrow columns, and vectorised operations on ragged arrays.

A ragged array is one flat array plus the offsets in ``bounds``: item ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Odd 64-bit constants with well-distributed bits: the polynomial hash base and the multipliers for `mix_hashes`.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_CACHED_POWERS = 2**20
_WORD_BATCH_BYTES = 2**19


class WordSpans(NamedTuple):
    """Start and stop offsets of the words in a batch of texts, and the bounds that group the words by text."""

    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


def lengths_to_bounds(lengths) -> np.ndarray:
    """Return the bounds of consecutive items with the given lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def bounds_to_item_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the item index for each position in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the ranges into one concatenated array of positions."""
    bounds = lengths_to_bounds(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def ranges_to_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the ranges, which must be sorted and non-overlapping."""
    lengths = np.diff(np.column_stack([starts, stops]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def min_per_group(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the minimum integer value in each of ``num_groups`` groups, indexed by group id."""
    minimums = np.full(num_groups, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and bounds of a string or binary column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_column(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each item."""
    offsets = (bounds * flat.itemsize).astype(np.int64)
    data = np.ascontiguousarray(flat).view(np.uint8)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def extract_ranges(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Copy the given ranges of ``data`` into a binary column. Ranges may overlap."""
    return to_binary_column(
        data[expand_ranges(starts, stops - starts)], lengths_to_bounds(stops - starts)
    )


def to_list_column(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def find_words(in_word: np.ndarray, bounds: np.ndarray) -> WordSpans:
    """Find the maximal runs of true values that don't cross a text boundary."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    return WordSpans(
        starts,
        np.flatnonzero(in_word > continues_word[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def split_on_whitespace(data: np.ndarray, bounds: np.ndarray) -> WordSpans:
    """Split texts into words on ASCII whitespace: space, and tab through carriage return."""
    return find_words((data != 0x20) & ((data < 0x09) | (data > 0x0D)), bounds)


def iter_word_batches(
    data: np.ndarray, words: WordSpans
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the words in small batches, each as its bytes and the batch-relative start and stop offsets."""
    batch_starts = np.searchsorted(
        words.starts, np.arange(0, len(data), _WORD_BATCH_BYTES)
    )
    for batch_start, batch_stop in pairwise(
        np.union1d(batch_starts, len(words.starts))
    ):
        starts = words.starts[batch_start:batch_stop]
        stops = words.stops[batch_start:batch_stop]
        yield data[starts[0] : stops[-1]], starts - starts[0], stops - starts[0]


def hash_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    hashes = (
        SpanHasher(batch).spans(starts, stops)
        for batch, starts, stops in iter_word_batches(data, words)
    )
    return np.concatenate([np.empty(0, np.uint64), *hashes])


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so that every output bit depends on every input bit."""
    for multiplier in _MIX_MULTIPLIERS:
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


class SpanHasher:
    """Computes a 64-bit polynomial hash of any range in a sequence of unsigned values, in constant time per range."""

    def __init__(self, values: np.ndarray):
        size = len(values)
        powers, self._inverses = (
            _cached_powers() if size < _CACHED_POWERS else _compute_powers(size + 1)
        )
        self._sums = np.zeros(size + 1, np.uint64)
        np.multiply(values, powers[:size], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        polynomials = (self._sums[stops] - self._sums[starts]) * self._inverses[starts]
        return mix_hashes(polynomials + (stops - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hash each sliding window of ``width`` values. The hashes are unmixed, so only their high bits are uniform."""
        hashes = self._sums[width:] - self._sums[:-width]
        hashes *= self._inverses[: len(hashes)]
        return hashes


def _compute_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash base raised to the powers 1, 2, 3, ... and 0, -1, -2, ..., modulo 2^64."""
    inverses = np.cumprod(np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64))
    return np.cumprod(np.full(size, _HASH_BASE, np.uint64)), inverses * np.uint64(
        _HASH_BASE
    )


@lru_cache(maxsize=1)
def _cached_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_powers(_CACHED_POWERS)
