"""Split texts into excerpts so that identical windows can be co-located without shuffling every window.

A *window* is a fixed number of consecutive units (bytes or words) in one text. Its *anchor* is its minimizer: the
smallest hash among its substrings of half that length. Identical windows therefore have the same anchor regardless
of position. Adjacent windows usually share an anchor, and such a run of windows is an *excerpt*. Every window belongs
to exactly one excerpt.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from latecast.llm.arrays import (
    SpanHasher,
    to_binary_column,
    extract_ranges,
    flatten_bytes,
    mix_hashes,
    bounds_to_item_indices,
    expand_ranges,
    split_on_whitespace,
)


class WindowSpec(NamedTuple):
    """Window size: ``width`` whitespace-delimited words if ``of_words`` is set, otherwise ``width`` bytes."""

    width: int
    of_words: bool


class Excerpts(NamedTuple):
    """Parallel arrays of each excerpt's text index, unit range in the concatenated texts, and anchor."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray

    def where(self, selection: np.ndarray) -> "Excerpts":
        return Excerpts(*(column[selection] for column in self))


class AnchoredTexts:
    """Texts concatenated into one sequence of units, delimited by ``bounds``.

    Each text starts ``unit_offset`` units into its original document.
    """

    def __init__(self, texts: pa.Array, window_spec: WindowSpec, unit_offset: int = 0):
        self._width = window_spec.width
        self._skipped = unit_offset
        self._data, self.bounds = flatten_bytes(texts)
        self._words = None
        self._hasher = SpanHasher(self._data)
        if window_spec.of_words:
            self._words = split_on_whitespace(self._data, self.bounds)
            self.bounds = self._words.bounds
            self._hasher = SpanHasher(
                self._hasher.spans(self._words.starts, self._words.stops)
            )

    def excerpts(self) -> Excerpts:
        anchor_width = (self._width + 1) // 2
        anchors = _sliding_minimum(
            self._hasher.windows(anchor_width), self._width - anchor_width + 1
        )
        start_limits = np.maximum(self.bounds[1:] - self._width + 1, self.bounds[:-1])
        is_boundary = np.ones(len(anchors) + 1, bool)
        np.not_equal(anchors[1:], anchors[:-1], out=is_boundary[1:-1])
        is_boundary[
            np.minimum(np.concatenate([self.bounds, start_limits]), len(anchors))
        ] = True

        # Split overly long runs. Only periodic text keeps the same anchor for that long.
        run_bounds = np.flatnonzero(is_boundary)
        for run in np.flatnonzero(np.diff(run_bounds) > self._width):
            is_boundary[run_bounds[run] : run_bounds[run + 1] : self._width] = True

        run_bounds = np.flatnonzero(is_boundary)
        starts = run_bounds[:-1]
        text_indices = bounds_to_item_indices(np.searchsorted(starts, self.bounds))
        return Excerpts(
            text_indices,
            starts,
            run_bounds[1:] + self._width - 1,
            mix_hashes(anchors[starts]),
        ).where(starts < start_limits[text_indices])

    def single_windows(self, excerpts: Excerpts) -> Excerpts:
        """Explode the excerpts into one excerpt per window, using the hash of the full window as its anchor."""
        window_counts = excerpts.stop - excerpts.start - self._width + 1
        starts = expand_ranges(excerpts.start, window_counts)
        stops = starts + self._width
        return Excerpts(
            np.repeat(excerpts.text, window_counts),
            starts,
            stops,
            self._hasher.spans(starts, stops),
        )

    def places(self, excerpts: Excerpts) -> np.ndarray:
        """Return each excerpt's start offset in its original document."""
        return excerpts.start - self.bounds[excerpts.text] + self._skipped

    def hashes(self, excerpts: Excerpts) -> np.ndarray:
        return self._hasher.spans(excerpts.start, excerpts.stop)

    def contents(self, excerpts: Excerpts) -> pa.Array:
        if self._words is None:
            return extract_ranges(self._data, excerpts.start, excerpts.stop)
        return extract_ranges(
            self._data,
            self._words.starts[excerpts.start],
            self._words.stops[excerpts.stop - 1],
        )


def iter_anchored_chunks(
    texts: pa.Array, window_spec: WindowSpec, chunk_bytes: int
) -> Iterator[AnchoredTexts]:
    """Yield a batch of short texts as one chunk, or split a single long text into several.

    Chunks overlap so that each window falls in exactly one chunk.
    """
    data, bounds = flatten_bytes(texts)
    if len(texts) > 1 or len(data) <= chunk_bytes:
        yield AnchoredTexts(texts, window_spec)
        return
    starts = range(len(data))
    stops = range(1, len(data) + 1)
    if window_spec.of_words:
        starts, stops, _ = split_on_whitespace(data, bounds)
    num_windows = len(starts) - window_spec.width + 1
    step = max(1, math.ceil(num_windows * chunk_bytes / len(data)))
    for first_unit in range(0, num_windows, step):
        last_unit = min(first_unit + step, num_windows) + window_spec.width - 2
        yield AnchoredTexts(
            to_binary_column(data, np.array([starts[first_unit], stops[last_unit]])),
            window_spec,
            first_unit,
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
