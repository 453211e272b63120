"""Binary codes for unit vectors, split into substrings for multi-index Hamming search.

The codes come from Gong and Lazebnik, "Iterative quantization" (2011), and the search from Norouzi, Punjani and
Fleet, "Fast search in Hamming space with multi-index hashing" (2012).
"""

import math
from typing import NamedTuple

import numpy as np

MAX_TABLES = 96

_MAX_AXES = 64
_ITERATIONS = 30
_TRIAL_PAIRS = 4096


class CodeBook(NamedTuple):
    """Encodes vectors as ``tables`` substrings of ``bits`` bits each.

    The codes of similar vectors are within Hamming distance ``radius``.
    """

    centre: np.ndarray
    projection: np.ndarray
    tables: int
    bits: int
    radius: int

    @property
    def substring_type(self) -> np.dtype:
        return np.min_scalar_type(2**self.bits - 1)

    def substrings(self, unit_vectors: np.ndarray) -> np.ndarray:
        signs = ((unit_vectors - self.centre) @ self.projection > 0).reshape(
            len(unit_vectors), self.tables, self.bits
        )
        return (signs @ (1 << np.arange(self.bits))).astype(self.substring_type)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the rotation that minimises the binary quantization error of centred points and balances the bits."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2)).Q
    for _ in range(_ITERATIONS):
        quantized = np.where(points @ rotation > 0, 1.0, -1.0)
        u, _, vt = np.linalg.svd(points.T @ quantized)
        rotation = u @ vt
    return rotation


def learn_codes(
    sample: np.ndarray, bits: int, min_cosine: float, recall: float, seed: int = 0
) -> CodeBook:
    """Fit codes to unit vectors, adding tables until ``recall`` of the pairs at exactly ``min_cosine`` collide in one.

    Longer codes concatenate rotations from several random initialisations. Recall is measured on synthetic pairs. If
    `MAX_TABLES` tables miss the target, substrings are shortened, at worst to zero bits, which makes every pair a
    candidate.
    """
    rng = np.random.default_rng(seed)
    centre = sample.mean(axis=0)
    centred = sample - centre
    principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_AXES:]
    left, right = (
        vectors - centre for vectors in _generate_trial_pairs(sample, min_cosine, rng)
    )
    projection = principal_axes[:, :0]
    bit_mismatches = np.empty((len(left), 0), bool)
    for substring_bits in range(bits, 0, -1):
        is_candidate = np.zeros(len(left), bool)
        for code_bits in range(
            substring_bits, substring_bits * MAX_TABLES + 1, substring_bits
        ):
            while projection.shape[1] < code_bits:
                rotated_axes = principal_axes @ learn_rotation(
                    centred @ principal_axes, rng
                )
                projection = np.hstack([projection, rotated_axes])
                bit_mismatches = np.hstack(
                    [
                        bit_mismatches,
                        (left @ rotated_axes > 0) != (right @ rotated_axes > 0),
                    ]
                )
            is_candidate |= ~bit_mismatches[
                :, code_bits - substring_bits : code_bits
            ].any(axis=1)
            if is_candidate.mean() >= recall:
                hamming_distances = bit_mismatches[:, :code_bits].sum(axis=1)
                radius = math.ceil(hamming_distances.max() + hamming_distances.std())
                return CodeBook(
                    centre,
                    projection[:, :code_bits],
                    code_bits // substring_bits,
                    substring_bits,
                    radius,
                )
    return CodeBook(centre, projection[:, :0], tables=1, bits=0, radius=0)


def _generate_trial_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with rotated copies at the given cosine similarity.

    Half are rotated in a random direction, and half almost directly towards another sampled vector.
    """
    originals, targets = sample[rng.integers(len(sample), size=(2, _TRIAL_PAIRS))]
    directions = rng.standard_normal(originals.shape)
    directions[::2] = targets[::2] + 1e-6 * directions[::2]
    directions -= (directions * originals).sum(axis=1, keepdims=True) * originals
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-300)
    return originals, cosine * originals + math.sqrt(1 - cosine**2) * directions
