"""Approximate search for word sequences in texts, tolerating a fraction of substituted, inserted or deleted words.

Uses the embedding of Chakraborty, Goldenberg and Koucký (CGK), "Streaming algorithms for embedding and computing
edit distance in the low distance regime" (2016): at each step a random walk emits the current word, and a random bit
derived from the step and that word decides whether it advances. Walks over similar sequences resynchronise after each
edit, so their outputs are close in Hamming distance, and a few sampled positions form a locality-sensitive hash (LSH).
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from latecast.llm.arrays import (
    SpanHasher,
    lengths_to_bounds,
    mix_hashes,
    expand_ranges,
    find_run_bounds,
)

_MAX_WINDOW = 64
_MAX_REPETITIONS = 512
_SAMPLED_STEPS = 3
_TRIALS = 512
_GRAM = 3
_SCREEN_BITS = 22
_WORK_PER_STEP = 2**17


class Match(NamedTuple):
    """The best match of an item in a text, as a range of word positions in the text."""

    text: int
    item: int
    start: int
    stop: int
    edits: int


class ItemPart(NamedTuple):
    """A whole item, or one of the equal-sized parts of a long item.

    In any match, at least one part has no more than its proportional share of the edits.
    """

    item: int
    offset: int
    words: np.ndarray


class CGKWalks:
    """Independent CGK walks over fixed-length windows. Each walk samples its own steps to build an LSH key."""

    def __init__(self, window: int, rng: np.random.Generator):
        self.window = window
        self.repetitions = _MAX_REPETITIONS
        n_steps = math.ceil(1.6 * window)
        self._coins = (
            rng.integers(2**32, size=(n_steps, _MAX_REPETITIONS, 1), dtype=np.uint32)
            | 1
        )
        self._sampled = (
            rng.random((n_steps, _MAX_REPETITIONS)).argsort(axis=0) < _SAMPLED_STEPS
        )

    def keys(
        self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return a column of LSH keys for the window at each start, zero-padding windows that extend past their stop."""
        positions = starts[:, None] + np.arange(len(self._coins))
        in_bounds = positions < np.minimum(stops, starts + self.window)[:, None]
        padded_words = (
            words.take(positions, mode="clip").astype(np.uint32) * in_bounds
        ).ravel()
        cursors = np.tile(
            np.arange(len(starts)) * len(self._coins), (self.repetitions, 1)
        )
        keys = np.repeat(
            np.arange(self.repetitions, dtype=np.uint64)[:, None], len(starts), axis=1
        )
        for multipliers, sampled in zip(
            self._coins[:, : self.repetitions], self._sampled[:, : self.repetitions]
        ):
            emitted = padded_words.take(cursors)
            keys[sampled] = mix_hashes(keys[sampled]) + emitted[sampled]
            cursors += emitted * multipliers >> 31
        return keys


class SizeClass:
    """LSH tables for item parts of similar length, with the number of repetitions tuned to the target recall."""

    def __init__(
        self,
        parts: Sequence[ItemPart],
        edit_percent: int,
        recall: float,
        rng: np.random.Generator,
    ):
        lengths = np.array([len(part.words) for part in parts])
        max_edits = lengths * edit_percent // 100
        self._items, self._offsets = np.array(
            [(part.item, part.offset) for part in parts]
        ).T
        self._min_grams = int((lengths - _GRAM + 1 - _GRAM * max_edits).min())
        self._reach = int((lengths + max_edits).max())
        self._lead = _GRAM * int(max_edits.max())
        self._walks = CGKWalks(int(lengths.min()), rng)

        originals = [parts[i].words for i in rng.integers(len(parts), size=_TRIALS)]
        edited = [
            _apply_random_edits(words, len(words) * edit_percent // 100, rng)
            for words in originals
        ]
        recall_curve = np.logical_or.accumulate(
            self._keys_of(originals) == self._keys_of(edited)
        ).mean(axis=1)
        self._walks.repetitions = min(
            int(np.searchsorted(recall_curve, recall)) + 1, _MAX_REPETITIONS
        )
        self.recall = float(recall_curve[self._walks.repetitions - 1])

        keys = self._keys_of([part.words for part in parts]).ravel()
        order = np.argsort(keys)
        self._buckets = find_run_bounds(keys[order])
        self._keys = keys[order[self._buckets[:-1]]]
        self._members = order % len(parts)

    def window_starts(self, trigram_hits: np.ndarray, n_words: int) -> np.ndarray:
        """Return the possible match starts, given the positions of trigrams that occur in any part.

        Relies on each edit changing at most three trigrams.
        """
        if self._min_grams < 1:
            return np.arange(n_words)
        last = trigram_hits[self._min_grams - 1 :]
        first = trigram_hits[: len(last)]
        previous = np.append(-1, trigram_hits)[: len(last)]
        min_starts = np.maximum.reduce(
            [previous + 1, first - self._lead, last + _GRAM - self._reach]
        )
        return expand_ranges(min_starts, np.maximum(first + 1 - min_starts, 0))

    def collisions(
        self, words: np.ndarray, bounds: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text, item, estimated item start) for each window that shares an LSH key with a part of the item."""
        chunk_size = max(
            1,
            _WORK_PER_STEP
            // (self._walks.repetitions * -(-int(np.diff(self._buckets).max()) // 32)),
        )
        for chunk in (
            starts[offset : offset + chunk_size]
            for offset in range(0, len(starts), chunk_size)
        ):
            texts = np.searchsorted(bounds, chunk, "right") - 1
            keys = self._walks.keys(words, chunk, bounds[texts + 1]).ravel()
            buckets = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
            hits = np.flatnonzero(self._keys[buckets] == keys)
            bucket_starts = self._buckets[buckets[hits]]
            sizes = self._buckets[buckets[hits] + 1] - bucket_starts
            pairs = self._members[expand_ranges(bucket_starts, sizes)] * len(
                chunk
            ) + np.repeat(hits % len(chunk), sizes)
            part, window = np.divmod(np.unique(pairs), len(chunk))
            yield from np.column_stack(
                [texts[window], self._items[part], chunk[window] - self._offsets[part]]
            ).tolist()

    def _keys_of(self, sequences: Sequence[np.ndarray]) -> np.ndarray:
        bounds = lengths_to_bounds([len(words) for words in sequences])
        return self._walks.keys(np.concatenate(sequences), bounds[:-1], bounds[1:])


class ItemIndex:
    """Search index that matches items (arrays of word hashes) with edits up to ``edit_percent`` of their length.

    ``recall`` is measured on copies with the maximum number of edits; an unreachable target raises ``ValueError``.
    Exact matches are always found. Windows with too few of the items' trigrams provably can't match and are skipped.
    """

    def __init__(
        self,
        items: Sequence[np.ndarray],
        edit_percent: int,
        recall: float,
        seed: int = 0,
    ):
        self._items = items
        self._edit_percent = edit_percent
        parts_by_size = defaultdict(list)
        for item_idx, words in enumerate(items):
            parts = np.array_split(words, math.ceil(len(words) / _MAX_WINDOW))
            for offset, part in zip(lengths_to_bounds(list(map(len, parts))), parts):
                parts_by_size[int(math.log(len(part), 1.25))].append(
                    ItemPart(item_idx, offset, part)
                )

        rng = np.random.default_rng(seed)
        self._classes = {
            size: SizeClass(parts_by_size[size], edit_percent, recall, rng)
            for size in sorted(parts_by_size)
        }
        if any(size_class.recall < recall for size_class in self._classes.values()):
            raise ValueError(
                f"A recall of {recall} is out of reach with {edit_percent}% of edits"
            )
        self._screen = np.zeros(2**_SCREEN_BITS, np.uint8)
        for size, parts in parts_by_size.items():
            for part in parts:
                self._screen[_ngram_slots(part.words)] |= 1 << size % 8

    def search(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[Match]:
        """Yield the best match of each item in each text, verified by exact edit distance."""
        class_masks = self._screen.take(_ngram_slots(words))
        trigram_hits = np.flatnonzero(class_masks)
        candidates = defaultdict(list)
        for size, size_class in self._classes.items():
            starts = size_class.window_starts(
                trigram_hits[class_masks[trigram_hits] & 1 << size % 8 > 0], len(words)
            )
            for text_idx, item_idx, start in size_class.collisions(
                words, bounds, starts
            ):
                candidates[text_idx, item_idx].append(start - int(bounds[text_idx]))
        for (text_idx, item_idx), starts in candidates.items():
            yield from self._verify(
                text_idx,
                words[bounds[text_idx] : bounds[text_idx + 1]],
                item_idx,
                np.sort(starts),
            )

    def _verify(
        self, text_idx: int, words: np.ndarray, item_idx: int, starts: np.ndarray
    ) -> Iterator[Match]:
        pattern = self._items[item_idx].tolist()
        max_edits = len(pattern) * self._edit_percent // 100
        match_ends = []
        for cluster in np.split(
            starts, np.flatnonzero(np.diff(starts) > len(pattern)) + 1
        ):
            low = max(int(cluster[0]) - 2 * max_edits, 0)
            high = int(cluster[-1]) + len(pattern) + 2 * max_edits
            edits, stop = find_best_match_end(pattern, words[low:high].tolist())
            match_ends.append((edits, low + stop))
        edits, stop = min(match_ends)
        if edits <= max_edits:
            _, length = find_best_match_end(
                pattern[::-1], words[:stop][::-1][: len(pattern) + max_edits].tolist()
            )
            yield Match(text_idx, item_idx, stop - length, stop, edits)


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from the pattern to any span of the text, and the end of the first such span.

    Uses Myers' bit-vector algorithm (1999): bit ``i`` marks a positive or negative delta in row ``i`` of the dynamic
    programming table, either vertical (``v_pos``, ``v_neg``) or horizontal (``h_pos``, ``h_neg``).
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    top_bit = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for stop, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> top_bit & 1) - (h_neg >> top_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, stop)
    return best


def _ngram_slots(words: np.ndarray) -> np.ndarray:
    return (SpanHasher(words).windows(_GRAM) >> np.uint64(64 - _SCREEN_BITS)).view(
        np.int64
    )


def _apply_random_edits(
    words: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with a deletion, insertion or substitution at each of ``n_edits`` random positions."""
    edited = words.tolist()
    for position in sorted(
        rng.choice(len(words), n_edits, replace=False), reverse=True
    ):
        n_deleted, n_inserted = ((1, 0), (0, 1), (1, 1))[rng.integers(3)]
        edited[position : position + n_deleted] = rng.integers(
            2**63, size=n_inserted
        ).tolist()
    return np.array(edited, np.uint64)
