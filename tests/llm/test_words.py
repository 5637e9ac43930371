import re

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS
from tillhouse.llm.pre_tokens import SPLIT_PATTERN, PreTokenCache
from tillhouse.llm.words import split_alphanumeric, shingle_sets, split_on_whitespace

TEXTS_STRATEGY = st.lists(
    st.text("abAB éÉ\n\t.'s1\x00\xa0\u2003\u3000\x85", max_size=40),
    min_size=1,
    max_size=5,
)
HYPOTHESIS_SETTINGS = settings(max_examples=150, deadline=None, database=None)


def split(text: str) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = [word for text in texts for word in split(text)]
    hashes = split_on_whitespace(pa.array(texts)).hashes().tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingle_set_sizes_match_python_sets(texts, width):
    expected = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in map(split, texts)
    ]
    assert shingle_sets(
        split_on_whitespace(pa.array(texts)), width
    ).sizes.tolist() == list(map(len, expected))


def test_long_words_differing_in_suffix_or_order_have_distinct_hashes():
    texts = [
        "a" * 100 + "b",
        "a" * 100 + "c",
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "a",
        "a\x00",
    ]
    assert len(set(split_on_whitespace(pa.array(texts)).hashes())) == len(texts)


def test_split_alphanumeric_ignores_unicode_case_and_punctuation():
    actual, expected = (
        split_alphanumeric(pa.array([text])).hashes()
        for text in ("«ÉTÉ» — chaud, 42！", "été\nchaud 42")
    )
    assert actual.tolist() == expected.tolist()


def test_split_alphanumeric_preserves_code_point_positions():
    for text in filter(None, EDGE_CASE_TEXTS):
        assert (
            len(split_alphanumeric(pa.array([text])).data.tobytes().decode())
            == len(text) + 1
        )


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_chunked_pre_tokenization_matches_whole_text_split(texts):
    lengths, offsets = PreTokenCache(
        lambda pre_tokens: [
            len(pre_token).to_bytes(4, "little") for pre_token in pre_tokens
        ]
    )(pa.array(texts))
    expected = [
        [len(pre_token.encode()) for pre_token in regex.findall(SPLIT_PATTERN, text)]
        for text in texts
    ]
    assert [
        lengths[offsets[i] : offsets[i + 1]].tolist() for i in range(len(texts))
    ] == expected
