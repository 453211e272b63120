"""Self-contained, checksummed blocks of token ids, compressed by context mixing and range coding.

A block is split into lanes of consecutive ids, which are coded in parallel with one shared adaptive model. The model
is reset for every block and updated every few steps, using only ids that the decoder has also seen by then. It uses
only integer arithmetic, so the encoder and decoder agree on any platform.

Layout, little-endian: the magic ``LCT1``; as 32-bit integers the CRC-32 of the remaining bytes, the CRC-32 of the
ids, and the counts of ids, lanes and distinct ids; the distinct ids (32-bit); each lane's digit count (16-bit);
the range coder's digits (32-bit).
"""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from latecast.llm.arrays import lengths_to_bounds
from latecast.llm.range_coder import RangeDecoder, RangeEncoder
from latecast.llm.tokenizing import ID_TYPE

_MAGIC = b"LCT1"
_CHECKSUM_HEADER = struct.Struct("<4sI")
_HEADER = struct.Struct("<4I")

_IDS_PER_LANE = 512
_MAX_STEPS_PER_UPDATE = 8
_ORDER2_SLOTS = 2**18
_ORDER2_MULTIPLIER = 40_503
_WEIGHT_BITS = 8
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = 2**_CONFIDENCE_BITS - 1


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class SymbolPrediction(NamedTuple):
    """Model output for a batch of contexts: the order-1 and order-2 predictions, and each order's mixing weight."""

    guess1: np.ndarray
    guess2: np.ndarray
    weight0: np.ndarray
    weight1: np.ndarray
    weight2: np.ndarray
    situation: np.ndarray


class ContextMixer:
    """A weighted mixture of three next-symbol predictors.

    Order 0 uses the symbol frequencies seen so far. Orders 1 and 2 each store, per context, the most likely next
    symbol and a confidence counter. Each order is weighted by its hit rate in the same mixing context
    (``situation``), which consists of the two confidence counters and whether the predictions agree.
    """

    def __init__(self, alphabet_size: int):
        self._order0_bits = max(16, alphabet_size.bit_length() + 2)
        self.bits = self._order0_bits + _WEIGHT_BITS
        if self.bits > 32:
            raise ValueError(f"A block can't hold {alphabet_size} distinct ids")
        self._counts = np.ones(alphabet_size, np.int64)
        self._order1 = np.zeros(alphabet_size, np.int32)
        self._order2 = np.zeros(_ORDER2_SLOTS, np.int32)
        self._successes = np.tile(np.array([[16], [1], [1]]), 2 << 2 * _CONFIDENCE_BITS)
        self._rescale()

    def forecast(self, prev1: np.ndarray, prev2: np.ndarray) -> SymbolPrediction:
        entry1 = self._order1.take(prev1)
        entry2 = self._order2.take(_order2_slot(prev1, prev2))
        predicted1 = entry1 >> _CONFIDENCE_BITS
        predicted2 = entry2 >> _CONFIDENCE_BITS
        confidence = (
            entry1 & _MAX_CONFIDENCE
        ) << _CONFIDENCE_BITS | entry2 & _MAX_CONFIDENCE
        mixing_context = (confidence << 1 | (predicted1 == predicted2)).astype(np.intp)
        return SymbolPrediction(
            predicted1,
            predicted2,
            *(weights.take(mixing_context) for weights in self._weights),
            mixing_context,
        )

    def interval(
        self, prediction: SymbolPrediction, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's coding interval within ``2**bits``."""
        predicted1, predicted2, weight0, weight1, weight2, _ = prediction
        start = (
            weight0 * self._starts.take(symbols)
            + weight1 * (predicted1 < symbols)
            + weight2 * (predicted2 < symbols)
        )
        size = (
            weight0 * self._sizes.take(symbols)
            + weight1 * (predicted1 == symbols)
            + weight2 * (predicted2 == symbols)
        )
        return start, size

    def symbol_at(self, prediction: SymbolPrediction, points: np.ndarray) -> np.ndarray:
        """Invert `interval`: subtract the order-1 and order-2 weight below each point, then look it up in order 0."""
        predicted1, predicted2, weight0, weight1, weight2, _ = prediction
        offset1 = (
            points
            - weight0 * self._starts.take(predicted1)
            - weight2 * (predicted2 < predicted1)
        )
        offset2 = (
            points
            - weight0 * self._starts.take(predicted2)
            - weight1 * (predicted1 <= predicted2)
        )
        order0_points = (
            points
            - np.minimum(np.maximum(offset1, 0), weight1)
            - np.minimum(np.maximum(offset2, 0), weight2)
        )
        if self._symbol_table is None:
            self._symbol_table = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        return self._symbol_table.take(order0_points // weight0, mode="clip")

    def learn(self, history: np.ndarray, prediction: SymbolPrediction) -> None:
        """Update all orders and the weights. ``history`` has two rows of context, then one row per predicted step."""
        symbols = history[2:]
        prev1 = history[1:-1]
        prev2 = history[:-2]
        order2_hits = prediction.guess2 == symbols
        best_order = ((prediction.guess1 == symbols) | order2_hits).view(
            np.uint8
        ) + order2_hits.view(np.uint8)
        outcomes = np.bincount(
            (3 * prediction.situation + best_order).ravel(),
            minlength=self._successes.size,
        )
        self._successes += outcomes.reshape(-1, 3).T
        self._counts += 16 * np.bincount(symbols.ravel(), minlength=len(self._counts))
        _update_context_table(self._order1, prev1.ravel(), symbols.ravel())
        _update_context_table(
            self._order2, _order2_slot(prev1, prev2).ravel(), symbols.ravel()
        )
        self._rescale()

    def _rescale(self) -> None:
        remaining_mass = (1 << self._order0_bits) - len(self._counts)
        self._sizes = 1 + self._counts * remaining_mass // self._counts.sum()
        self._starts = lengths_to_bounds(self._sizes)
        self._symbol_table = None
        context_weights = (
            self._successes[1:] * (2**_WEIGHT_BITS - 1) // self._successes.sum(axis=0)
        )
        self._weights = (
            2**_WEIGHT_BITS - context_weights.sum(axis=0),
            *(context_weights << self._order0_bits),
        )


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of token ids into a block."""
    ids = np.ascontiguousarray(ids, ID_TYPE)
    alphabet, symbols = _dictionary_encode(ids)
    num_lanes = -(-len(ids) // _IDS_PER_LANE)
    history = _allocate_history(len(ids), num_lanes)
    history[2:] = (
        np.pad(symbols, (0, history[2:].size - len(ids))).reshape(num_lanes, -1).T
    )

    model = ContextMixer(len(alphabet))
    encoder = RangeEncoder(num_lanes, len(history) - 2)
    for window in _iter_update_windows(history):
        prediction = model.forecast(window[1:-1], window[:-2])
        for start, size in zip(*model.interval(prediction, window[2:])):
            encoder.write(start, size, model.bits)
        model.learn(window, prediction)
    digits, digit_counts = encoder.finish()

    header = _HEADER.pack(zlib.crc32(ids), len(ids), num_lanes, len(alphabet))
    body = b"".join(
        [
            header,
            alphabet.astype("<u4"),
            digit_counts.astype("<u2"),
            digits.astype("<u4"),
        ]
    )
    return _CHECKSUM_HEADER.pack(_MAGIC, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids. Raises `CorruptBlockError` if the block is corrupt."""
    body = memoryview(block)[_CHECKSUM_HEADER.size :]
    if len(body) < _HEADER.size or _CHECKSUM_HEADER.unpack_from(block) != (
        _MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError("The block doesn't match its checksum")
    checksum, num_ids, num_lanes, alphabet_size = _HEADER.unpack_from(body)
    alphabet = np.frombuffer(body, ID_TYPE, alphabet_size, _HEADER.size)
    digit_counts = np.frombuffer(body, "<u2", num_lanes, _HEADER.size + alphabet.nbytes)
    digits = np.frombuffer(
        body, "<u4", offset=_HEADER.size + alphabet.nbytes + digit_counts.nbytes
    )

    history = _allocate_history(num_ids, num_lanes)
    model = ContextMixer(alphabet_size)
    decoder = RangeDecoder(digits, digit_counts)
    for window in _iter_update_windows(history):
        predictions = []
        for step in range(2, len(window)):
            predictions.append(
                prediction := model.forecast(window[step - 1], window[step - 2])
            )
            window[step] = model.symbol_at(prediction, decoder.peek(model.bits))
            decoder.consume(*model.interval(prediction, window[step]), model.bits)
        model.learn(window, SymbolPrediction(*map(np.array, zip(*predictions))))

    ids = alphabet[history[2:].T.ravel()[:num_ids]]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("The decoded ids don't match their checksum")
    return ids


def _dictionary_encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and each id's index into them."""
    present = np.bincount(ids) > 0
    return np.flatnonzero(present), (np.cumsum(present, dtype=np.int32) - 1)[ids]


def _allocate_history(num_ids: int, num_lanes: int) -> np.ndarray:
    """Allocate one column of symbols per lane, with two leading rows of zeros as the initial context."""
    return np.zeros((2 + -(-num_ids // num_lanes), num_lanes), np.int32)


def _iter_update_windows(history: np.ndarray) -> Iterator[np.ndarray]:
    """Yield views of the steps between model updates, each with its two rows of context.

    Early windows are short so that the model adapts quickly.
    """
    offset = 0
    while offset < len(history) - 2:
        num_steps = min(max(offset, 1), _MAX_STEPS_PER_UPDATE)
        yield history[offset : offset + num_steps + 2]
        offset += num_steps


def _order2_slot(prev1: np.ndarray, prev2: np.ndarray) -> np.ndarray:
    return (prev2 * _ORDER2_MULTIPLIER + prev1) & (_ORDER2_SLOTS - 1)


def _update_context_table(
    table: np.ndarray, slots: np.ndarray, symbols: np.ndarray
) -> None:
    """Increment confidence on a hit and decrement it on a miss. A miss at zero confidence stores the observed symbol.

    If a slot occurs more than once, only its last symbol is applied.
    """
    slots = slots.astype(np.intp)
    entries = table.take(slots)
    confidence = entries & _MAX_CONFIDENCE
    is_hit = entries >> _CONFIDENCE_BITS == symbols
    updated = entries + (is_hit & (confidence < _MAX_CONFIDENCE)) - ~is_hit
    table[slots] = updated + ((symbols << _CONFIDENCE_BITS) - updated) * (
        ~is_hit & (confidence == 0)
    )
