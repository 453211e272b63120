"""Language identification with hyperdimensional profiles.

Each letter has a fixed random sign vector. A trigram's vector binds its letters' vectors: the first is rotated by two
positions and the second by one, and all three are multiplied element-wise. A text's profile bundles (sums) its trigram
vectors, and a language's prototype bundles the profiles of its texts. The predicted language is the one whose
prototype has the highest cosine similarity to the text's profile.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.llm.arrays import bounds_to_item_indices, find_run_bounds
from latecast.llm.runtime import (
    Columns,
    prepare_documents,
    map_partitions,
    map_texts,
    text_slices,
)

UNDETERMINED = "und"
DIMENSIONS = 1024

# Limits the size of the prototypes, which are collected and broadcast. Exceeding this many labels raises an error.
MAX_LANGUAGES = 1024

# Mean scores are smoothed with a prior of this many pseudo-documents at this score, which is well above chance.
_PRIOR_DOCUMENTS = 10
_PRIOR_SCORE = 0.3

_SLICE_ROWS = 256
_TRIGRAMS_PER_PRODUCT = 512


class LanguageProfiles(NamedTuple):
    """Language labels in alphabetical order, with one row of ``prototypes`` per language."""

    languages: list[str]
    prototypes: np.ndarray


def learn_languages(
    examples: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Build language prototypes from the full ``text`` of every row with a ``lang`` label.

    The sums are integers, so the result does not depend on row order.
    """
    labelled = examples.where(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    ).select("lang", "text")
    partial_sums = map_partitions(
        labelled,
        partial(_sum_vectors_by_language, dimensions),
        "lang string, profile array<long>",
    )
    sums = (
        partial_sums.select("lang", F.posexplode("profile").alias("axis", "value"))
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.array_sort(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "prototype"
            )
        )
    )
    rows = sums.orderBy("lang").take(MAX_LANGUAGES + 1)
    _check_language_count(len(rows))
    prototypes = np.array([row.prototype for row in rows], np.float64).reshape(
        len(rows), dimensions
    )
    return LanguageProfiles([row.lang for row in rows], prototypes)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each document's language using only its full text.

    Returns one row per document: ``doc_id``, ``lang_pred``, ``score`` (cosine similarity to that language's prototype,
    floored at 0) and ``n_letters``. Ties are broken alphabetically. The prediction is ``und`` with a score of 0 if the
    text is null or has no letters, or if no languages were learned.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    schema = "doc_id long, lang_pred string, score double, n_letters long"
    return map_texts(
        prepare_documents(docs),
        partial(_predict_language, broadcast_profiles),
        schema,
        _SLICE_ROWS,
    )


def find_unrecognised(
    predictions: DataFrame, min_score_ratio: float = 0.5, min_letters: int = 200
) -> DataFrame:
    """Return the materialized predictions that are ``und``, or score low despite having at least ``min_letters``.

    Scores increase with text length and vary by script, so the threshold is ``min_score_ratio`` times the smoothed
    mean score of all documents with the same prediction and the same letter count to within a factor of two.
    """
    scored = predictions.withColumn(
        "size_class", F.floor(F.log2(F.col("n_letters") + 1))
    )
    smoothed_mean = (F.sum("score") + _PRIOR_DOCUMENTS * _PRIOR_SCORE) / (
        F.count("*") + _PRIOR_DOCUMENTS
    )
    thresholds = scored.groupBy("lang_pred", "size_class").agg(
        (min_score_ratio * smoothed_mean).alias("bar")
    )
    is_outlier = (F.col("n_letters") >= min_letters) & (F.col("score") < F.col("bar"))
    # Safe to broadcast: there are at most 32 thresholds per language, and the number of languages is bounded.
    with_thresholds = scored.join(F.broadcast(thresholds), ["lang_pred", "size_class"])
    return with_thresholds.where(
        (F.col("lang_pred") == UNDETERMINED) | is_outlier
    ).select(predictions.columns)


class Trigrams:
    """Lowercase character trigrams for a batch of texts, with each run of non-letters collapsed to one space.

    A trigram that occurs ``n`` times in a text has weight ``1 + floor(log2(n))``, so repeated lines don't dominate.
    """

    def __init__(self, texts: pa.Array):
        raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        padded = [f" {text.decode(errors='replace')} " for text in raw]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        distinct_points = np.flatnonzero(np.bincount(code_points))
        normalized_chars = [
            chr(point).lower()[0] if chr(point).isalpha() else " "
            for point in distinct_points
        ]
        self._alphabet, symbol_ids = np.unique(normalized_chars, return_inverse=True)
        n_symbols = len(self._alphabet)
        self._texts = len(padded)
        lookup = np.zeros(
            distinct_points[-1] + 1,
            np.min_scalar_type(max(n_symbols**3 * self._texts, 2**16)),
        )
        lookup[distinct_points] = symbol_ids

        # Space sorts first, so it is symbol 0. Keep only the last space of each run, without merging across texts.
        symbols = lookup.take(code_points)
        text = np.repeat(
            np.arange(self._texts, dtype=lookup.dtype),
            [len(padded_text) for padded_text in padded],
        )
        keep_mask = np.append(
            (symbols[:-1] | symbols[1:] | text[:-1] ^ text[1:]) > 0, True
        )
        symbols, text = symbols[keep_mask], text[keep_mask]
        self.n_letters = np.add.reduceat(
            symbols > 0, find_run_bounds(text)[:-1], dtype=np.int64
        )

        codes = (
            (symbols[:-2] * n_symbols + symbols[1:-1]) * n_symbols + symbols[2:]
        ) * self._texts + text[2:]
        codes = np.sort(codes[text[:-2] == text[2:]])
        run_bounds = find_run_bounds(codes)
        self._trigram, self._text = np.divmod(
            codes[run_bounds[:-1]].astype(np.int64), self._texts
        )
        self._weight = np.frexp(np.diff(run_bounds))[1]

    def bundle(self, group_ids: np.ndarray, dimensions: int) -> np.ndarray:
        """Sum the text profiles by group, given one group id per text."""
        n_symbols = len(self._alphabet)
        n_groups = group_ids.max() + 1
        third = np.array(
            [_letter_vector(letter, dimensions) for letter in self._alphabet.tolist()]
        )
        first = np.roll(third, 2, axis=1)
        second = np.roll(third, 1, axis=1)
        profiles = np.zeros((n_groups, dimensions))
        run_bounds = find_run_bounds(self._trigram)
        for start in range(0, len(run_bounds) - 1, _TRIGRAMS_PER_PRODUCT):
            bounds = run_bounds[start : start + _TRIGRAMS_PER_PRODUCT + 1]
            trigrams = self._trigram[bounds[:-1]]
            entries = slice(bounds[0], bounds[-1])
            vectors = (
                first[trigrams // n_symbols**2]
                * second[trigrams // n_symbols % n_symbols]
                * third[trigrams % n_symbols]
            )
            flat_indices = group_ids[self._text[entries]] * len(
                trigrams
            ) + bounds_to_item_indices(bounds)
            weights = np.bincount(
                flat_indices, self._weight[entries], n_groups * len(trigrams)
            ).reshape(n_groups, -1)
            profiles += weights.astype(np.float32) @ vectors.astype(np.float32)
        return profiles


@lru_cache(maxsize=2**14)
def _letter_vector(letter: str, dimensions: int) -> np.ndarray:
    hash_bytes = np.frombuffer(
        hashlib.shake_128(letter.encode()).digest(dimensions), np.int8
    )
    return np.where(hash_bytes < 0, -1, 1).astype(np.int8)


def _sum_vectors_by_language(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    sums: dict[str, np.ndarray] = {}
    for examples in text_slices(batches):
        labels = examples["lang"].dictionary_encode()
        profiles = Trigrams(examples["text"]).bundle(
            labels.indices.to_numpy(), dimensions
        )
        for language, profile in zip(
            labels.dictionary.to_pylist(), profiles.astype(np.int64)
        ):
            sums[language] = sums.get(language, 0) + profile
        _check_language_count(len(sums))
    yield list(sums), list(sums.values())


def _predict_language(shared: Broadcast, docs: pa.RecordBatch) -> Columns:
    languages, prototypes = shared.value
    trigrams = Trigrams(docs["text"])
    if not languages:
        return (
            docs["doc_id"],
            [UNDETERMINED] * len(docs),
            np.zeros(len(docs)),
            trigrams.n_letters,
        )
    cosines = (
        _normalize_rows(trigrams.bundle(np.arange(len(docs)), prototypes.shape[1]))
        @ _normalize_rows(prototypes).T
    )
    nearest = np.where(trigrams.n_letters > 0, cosines.argmax(axis=1), len(languages))
    labels = pa.array([*languages, UNDETERMINED]).take(nearest)
    return docs["doc_id"], labels, cosines.max(axis=1).clip(0, 1), trigrams.n_letters


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(f"The examples have more than {MAX_LANGUAGES} languages")
