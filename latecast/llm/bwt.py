"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by refining their interleave.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). Like Egidi and Manzini,
"Lightweight BWT and LCP merging via the Gap algorithm" (2017), it derives longest common prefix (LCP) lengths from
the passes and skips rows that are already in their final position.

A collection is an array of positive symbols in which every string is terminated by `END_MARKER`. Each `END_MARKER` is
treated as a distinct symbol that sorts before later ones, so no match crosses a string boundary.
"""

from collections.abc import Sequence

import numpy as np

from latecast.llm.arrays import lengths_to_bounds, find_run_bounds

END_MARKER = 0


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of a collection and its BWT, the symbol preceding each suffix."""
    is_end = symbols == END_MARKER
    rank = np.where(is_end, np.cumsum(is_end), symbols + is_end.sum())
    suffix_array = np.arange(len(symbols))
    tied_rows = np.arange(len(symbols))
    depth = 1
    while len(tied_rows):
        tied_suffixes = suffix_array[tied_rows]
        rank_bits = int(rank.max()).bit_length()
        sort_keys = rank[tied_suffixes]
        for lookahead in range(1, 63 // rank_bits):
            sort_keys = sort_keys << rank_bits | rank.take(
                tied_suffixes + lookahead * depth, mode="clip"
            )
        order = np.argsort(sort_keys)
        suffix_array[tied_rows] = tied_suffixes = tied_suffixes[order]
        run_bounds = find_run_bounds(sort_keys[order])
        run_lengths = np.diff(run_bounds)
        rank[tied_suffixes] = np.repeat(tied_rows[run_bounds[:-1]], run_lengths)
        tied_rows = tied_rows[np.repeat(run_lengths > 1, run_lengths)]
        depth *= 63 // rank_bits
    return suffix_array, symbols[suffix_array - 1]


def merge(
    transforms: Sequence[np.ndarray], max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of several BWTs by their first ``max_depth`` symbols, without reading the original text.

    The interleave starts as the concatenation of the shards. Each pass follows the LF mapping from every row to the
    suffix that is one symbol longer, then stably sorts by that symbol, which extends the sorted prefix by one symbol.
    Rows that are still tied form a group, and a row in a singleton group is in its final position.

    Returns the interleave, as global row indices across all shards, and the LCP array: the length of each merged
    row's common prefix with the previous row, capped at ``max_depth``.
    """
    concatenated_bwt = np.concatenate(transforms)
    lf_mapping = np.empty(len(concatenated_bwt), np.intp)
    for offset, shard in zip(lengths_to_bounds(list(map(len, transforms))), transforms):
        lf_mapping[offset + np.argsort(shard, kind="stable")] = offset + np.arange(
            len(shard)
        )

    interleave = np.arange(len(concatenated_bwt))
    lcp = np.zeros(len(concatenated_bwt), np.int32)
    rows = interleave.copy()
    positions = interleave.copy()
    group_ids = lcp.copy()
    is_active = np.ones(len(concatenated_bwt), bool)
    for depth in range(1, max_depth + 1):
        mapped_rows = lf_mapping.take(rows)
        active_indices = np.flatnonzero(is_active.take(mapped_rows))
        symbols = concatenated_bwt.take(rows.take(active_indices))
        order = np.argsort(symbols, kind="stable")
        active_indices = active_indices.take(order)
        symbols = symbols.take(order)
        interleave[positions] = rows = mapped_rows.take(active_indices)

        group_ids = group_ids.take(active_indices)
        tied_with_prev = np.zeros(len(rows) + 1, bool)
        tied_with_prev[1:-1] = (
            (group_ids[1:] == group_ids[:-1])
            & (symbols[1:] == symbols[:-1])
            & (symbols[1:] != END_MARKER)
        )
        lcp[positions.compress(tied_with_prev[:-1])] = depth
        group_ids = np.cumsum(~tied_with_prev[:-1], dtype=np.int32)
        is_active[rows] = has_tie = tied_with_prev[:-1] | tied_with_prev[1:]
        positions = positions.compress(has_tie)
        if not len(positions):
            break
    return interleave, lcp
