import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from latecast.llm.tokenizing import WordEncoder, _build_encoder

FRAGMENTS = [
    *"aZé.,'s1 \n\t\x00\x1c ̸́Σİ日🙂<>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'ll",
    "x" * 22,
    "Word",
]
TEXT_STRATEGY = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


@pytest.fixture(scope="module")
def cramped_encoder(tokenizer):
    return WordEncoder(tokenizer, slots=16, pool_size=200)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, max_size=5))
def test_word_cache_ids_match_tokenizer(cramped_encoder, ids_of, texts):
    ids, offsets = cramped_encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(ids_of, texts))


def test_word_encoder_matches_tokenizer_on_simple_letters(tokenizer, ids_of):
    letters = "".join(filter(str.isalpha, map(chr, range(0x600))))
    text = " ".join(
        letters[start : start + size]
        for size in (1, 3)
        for start in range(len(letters))
    )
    encoder = _build_encoder(tokenizer.to_str())
    assert isinstance(encoder, WordEncoder)
    assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)
