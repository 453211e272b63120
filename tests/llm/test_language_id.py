import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from latecast.llm.language_id import (
    Trigrams,
    _letter_vector,
    identify_languages,
    learn_languages,
    find_unrecognised,
)
from latecast.llm.queries import language_id, read_table
from tests.llm.corpora import make_documents_df, generate_text

# Syllables used to generate text in each synthetic language.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ba ko mi tu re",
    "bb": "sch ung ei ver ä",
    "cc": "до на ст ов ли",
}


@settings(deadline=None)
@given(st.lists(st.text("abÄ1 .\n日", max_size=30) | st.text(), min_size=1, max_size=4))
def test_profile_is_weighted_sum_of_trigram_vectors(texts):
    expected = np.zeros((len(texts), 32))
    for profile, text in zip(expected, texts):
        words = "".join(
            char.lower()[0] if char.isalpha() else " " for char in text
        ).split()
        normalized = f" {' '.join(words)} "
        for trigram, count in Counter(
            zip(normalized, normalized[1:], normalized[2:])
        ).items():
            rotated = [
                np.roll(_letter_vector(letter, 32), 2 - position)
                for position, letter in enumerate(trigram)
            ]
            profile += count.bit_length() * np.prod(rotated, axis=0)
    trigrams = Trigrams(pa.array(texts))
    assert np.array_equal(trigrams.bundle(np.arange(len(texts)), 32), expected)
    assert trigrams.n_letters.tolist() == [
        sum(map(str.isalpha, text)) for text in texts
    ]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    rows = (
        language_id(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_flags_texts_without_letters_or_in_unknown_languages(spark):
    rng = random.Random(5)
    examples = [
        (lang, generate_text(rng, 100, syllables))
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for _ in range(5)
    ]
    examples += [(None, "ba ko"), ("aa", None), ("dd", ""), ("ee", "123")]
    profiles = learn_languages(
        spark.createDataFrame(examples, "lang string, text string")
    )
    mixed_language_text = (
        generate_text(rng, 3, SYLLABLES_BY_LANGUAGE["aa"])
        + " " * 50_000
        + generate_text(rng, 100_000, SYLLABLES_BY_LANGUAGE["cc"])
    )
    texts = {
        1: None,
        2: "",
        3: "12 + 3",
        4: "BAKOMI",
        5: mixed_language_text,
        6: generate_text(rng, 300, "γα λο πη σου θε"),
    }
    predictions_df = identify_languages(make_documents_df(spark, texts), profiles)
    actual = {
        row.doc_id: (row.lang_pred, row.score) for row in predictions_df.collect()
    }
    assert [actual[doc_id] for doc_id in (1, 2, 3)] == [("und", 0)] * 3
    assert (actual[4][0], actual[5][0], len(actual)) == ("aa", "cc", 6)
    assert sorted(
        row.doc_id for row in find_unrecognised(predictions_df).collect()
    ) == [1, 2, 3, 6]


def test_score_threshold_depends_on_language_and_text_length(spark):
    inliers = [("aa", 0.9, 3000), ("aa", 0.4, 200), ("bb", 0.1, 3000)] * 200
    outliers = [("aa", 0.4, 3000), ("bb", 0.02, 3000)]
    predictions_df = spark.createDataFrame(
        [*inliers, *outliers, ("aa", 0.0, 5)], ["lang_pred", "score", "n_letters"]
    )
    assert sorted(find_unrecognised(predictions_df).collect()) == outliers


def test_handles_tied_scores_and_empty_input(spark):
    training_df = spark.createDataFrame(
        [("zz", "ba ko"), ("yy", "ba ko")], "lang string, text string"
    )
    docs_df = make_documents_df(spark, {1: "ba ko"})
    assert (
        identify_languages(docs_df, learn_languages(training_df)).first().lang_pred
        == "yy"
    )
    assert (
        identify_languages(docs_df, learn_languages(training_df.limit(0)))
        .first()
        .lang_pred
        == "und"
    )
    assert (
        identify_languages(
            make_documents_df(spark, {}), learn_languages(training_df)
        ).collect()
        == []
    )
