"""A vectorized 64-bit range coder that processes many independent lanes, one symbol per lane per step.

A symbol is represented by its interval ``[start, start + size)`` out of ``2**bits``, with ``bits`` at most 32. Each
lane writes its own stream of 32-bit digits.
"""

import numpy as np

from latecast.llm.arrays import lengths_to_bounds

_DIGIT_BITS = np.uint64(32)
_DIGIT_MASK = np.uint64(2**32 - 1)
_FULL_RANGE = 2**64 - 1


class RangeEncoder:
    def __init__(self, lanes: int, steps: int):
        self._low = np.zeros(lanes, np.uint64)
        self._range = np.full(lanes, _FULL_RANGE, np.uint64)
        self._carry = np.zeros(lanes, bool)
        # Row k holds the k-th digit of every lane, with a pending carry in bit 32.
        self._digits = np.zeros((steps + 2, lanes), np.uint64)
        self._cursor = np.arange(lanes)

    def write(self, start: np.ndarray, size: np.ndarray, bits: int) -> None:
        scale = self._range >> np.uint64(bits)
        offset = scale * start.view(np.uint64)
        self._low += offset
        self._carry |= self._low < offset
        self._range = scale * size.view(np.uint64)
        self._shift_out(np.flatnonzero(self._range <= _DIGIT_MASK))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoder and return the digits concatenated in lane order, with the digit count of each lane."""
        lanes = len(self._low)
        self._shift_out(np.arange(lanes))
        self._shift_out(np.arange(lanes))
        counts = self._cursor // lanes
        digits = self._digits[: counts.max()]
        for row in range(len(digits) - 1, 0, -1):
            digits[row - 1] += digits[row] >> _DIGIT_BITS
        return (
            digits.astype(np.uint32).T[np.arange(len(digits)) < counts[:, None]],
            counts,
        )

    def _shift_out(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        cursor = self._cursor[lanes]
        self._digits.ravel()[cursor] = (
            low >> _DIGIT_BITS | self._carry[lanes].astype(np.uint64) << _DIGIT_BITS
        )
        self._cursor[lanes] = cursor + len(self._low)
        self._carry[lanes] = False
        self._low[lanes] = low << _DIGIT_BITS
        self._range[lanes] <<= _DIGIT_BITS


class RangeDecoder:
    def __init__(self, digits: np.ndarray, counts: np.ndarray):
        self._digits = digits.astype(np.uint64)
        lane_starts = lengths_to_bounds(counts)[:-1]
        self._code = (
            self._digits[lane_starts] << _DIGIT_BITS | self._digits[lane_starts + 1]
        )
        self._range = np.full(len(counts), _FULL_RANGE, np.uint64)
        self._cursor = lane_starts + 2

    def peek(self, bits: int) -> np.ndarray:
        """Return a value within the interval of each lane's next symbol, without consuming it."""
        return (self._code // (self._range >> np.uint64(bits))).view(np.int64)

    def consume(self, start: np.ndarray, size: np.ndarray, bits: int) -> None:
        scale = self._range >> np.uint64(bits)
        self._code -= scale * start.view(np.uint64)
        self._range = scale * size.view(np.uint64)
        lanes = np.flatnonzero(self._range <= _DIGIT_MASK)
        cursor = self._cursor[lanes]
        self._code[lanes] = self._code[lanes] << _DIGIT_BITS | self._digits[cursor]
        self._range[lanes] <<= _DIGIT_BITS
        self._cursor[lanes] = cursor + 1
