import codecs
import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    bag,
    create_documents_df,
    with_conflicting_columns,
)
from tillhouse.llm.bpe import (
    bpe_round_trip,
    decode,
    encode,
    encode_documents,
    load_ranks,
)
from tillhouse.llm.bpe_transducer import BpeTransducer
from tillhouse.llm.pre_tokens import SPLIT_PATTERN
from tillhouse.llm.utf8_stream import TokenDecoder, decode_utf8_chunk
from tillhouse.operators.frames import create_local_df

BYTE_RANKS = {byte.to_bytes(): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return load_ranks()


def create_reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_sample_encoding_matches_tiktoken_and_round_trips(
    spark, sample_dir, sample_texts, ranks
):
    ids = dict(
        zip(
            sample_texts,
            map(
                create_reference_encoding(ranks).encode_ordinary, sample_texts.values()
            ),
            strict=True,
        )
    )
    expected = [
        (
            doc_id,
            len(ids[doc_id]),
            digest(",".join(map(str, ids[doc_id]))),
            digest(text),
        )
        for doc_id, text in sample_texts.items()
    ]
    assert bag(bpe_round_trip(spark, sample_dir)) == bag(expected)


def test_encode_documents_handles_edge_cases(spark, ranks):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "word"),
        (99, "long text é " * 40_000),
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(create_documents_df(spark, rows)), ranks
    )
    reference = create_reference_encoding(ranks)
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), digest(text or ""))
        for doc_id, text in rows
    ]
    assert bag(encoded_df.select("doc_id", "token_ids", "decoded_sha256")) == bag(
        expected
    )
    assert encode_documents(create_documents_df(spark, []), ranks).collect() == []


def test_encode_and_decode_column_functions_round_trip(spark, ranks):
    round_trip_df = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", decode(encode("text", ranks), ranks)
    )
    assert bag(round_trip_df) == bag(enumerate(text or "" for text in EDGE_CASE_TEXTS))


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_with_unreachable_tokens_and_small_state_cache(
    seed,
):
    rng = random.Random(seed)
    tokens = sorted(
        {"".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(40)}
    )
    rng.shuffle(tokens)
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    transducer = BpeTransducer(ranks, most_states=rng.choice([5, 10_000]))
    reference = create_reference_encoding(ranks)
    for _ in range(200):
        word = "".join(rng.choices("abc", k=rng.randint(1, 30)))
        assert transducer.encode(word.encode()) == reference.encode_ordinary(word)


@pytest.mark.parametrize("unit", [b"a", b"ab", b"ingtion", "é".encode(), b"0"])
def test_tokens_are_emitted_after_bounded_lookahead(ranks, unit):
    transducer = BpeTransducer(ranks)
    emitted, pending = transducer.read(unit * 5000)
    assert len(pending) <= 8
    assert transducer.encode(unit * 5000 + b"s")[: len(emitted)] == emitted


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xf5"
        ),
        max_size=10,
    )
)
def test_decoder_replaces_invalid_utf8_like_python(ids):
    decoder = TokenDecoder(BYTE_RANKS)
    expected = bytes(ids).decode(errors="replace")
    assert "".join(decoder.stream(ids)) == expected
    assert decoder(pa.array([ids, [], ids], pa.list_(pa.int32()))).to_pylist() == [
        expected,
        "",
        expected,
    ]


def test_decoder_emits_character_on_final_byte():
    data = "a€😀".encode()
    reference_decoder = codecs.getincrementaldecoder("utf-8")()
    assert list(TokenDecoder(BYTE_RANKS).stream(data)) == [
        reference_decoder.decode(byte.to_bytes()) for byte in data
    ]
    assert decode_utf8_chunk(b"\xe2", b"\x82") == (b"\xe2\x82", b"")


def test_decode_handles_null_and_unknown_ids(spark):
    ids_df = create_local_df(
        spark, [(None,), ([97, None, -1, 999, 98],)], "ids array<int>"
    )
    assert bag(ids_df.select(decode("ids", BYTE_RANKS))) == [
        ("",),
        ("a\ufffd\ufffd\ufffdb",),
    ]
