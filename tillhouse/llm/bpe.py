"""Byte-level BPE encoding and decoding of a text column, each in one pass without a shuffle."""

import base64
from array import array
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, sha2, size

from tillhouse.llm.arrays import to_list_array, to_struct_array, map_in_chunks
from tillhouse.llm.bpe_transducer import BpeTransducer
from tillhouse.llm.corpus import read_table, resolve_tokenizer_path, sanitise_text
from tillhouse.llm.pre_tokens import PreTokenCache
from tillhouse.llm.utf8_stream import TokenDecoder

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Smaller than the pre-token cache used for token counting, to leave memory for the transducer's states.
_CACHE_BYTES = 2 << 20


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load a ``.tiktoken`` file with one base64 token and its rank per line. Defaults to the multilingual file."""
    with open(path or resolve_tokenizer_path(DEFAULT_RANKS_FILE), "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }
    if any(byte.to_bytes() not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a rank for each of the 256 bytes"
        )
    return ranks


def _make_encoder(ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    transducer = BpeTransducer(ranks)

    def encode_pre_tokens(pre_tokens: list[bytes]) -> list[bytes]:
        return [
            array("I", transducer.encode(pre_token)).tobytes()
            for pre_token in pre_tokens
        ]

    cache = PreTokenCache(encode_pre_tokens, most_bytes=_CACHE_BYTES)

    def encode_texts(texts: pa.Array) -> pa.Array:
        ids, offsets = cache(texts)
        return to_list_array(ids.view(np.int32), offsets)

    return encode_texts


def encode(text: Column | str, ranks: dict[bytes, int]) -> Column:
    """Encode text to ``tiktoken``-compatible ids, without truncation or special tokens. Null yields an empty array."""
    return map_in_chunks(
        partial(_make_encoder, ranks), sanitise_text(text), "array<int>"
    )


def decode(ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """Decode token ids to text (empty for a null array). Unknown or null ids and invalid UTF-8 become U+FFFD."""
    return map_in_chunks(
        partial(TokenDecoder, ranks),
        coalesce(ids, F.array().cast("array<int>")),
        "string",
    )


def _round_trip(text: Column | str, ranks: dict[bytes, int]) -> Column:
    """Encode and decode in a single UDF to avoid transferring the token ids to a second Python worker."""

    def make_round_trip_func() -> Callable[[pa.Array], pa.Array]:
        encoder = _make_encoder(ranks)
        decoder = TokenDecoder(ranks)
        return lambda texts: to_struct_array(
            token_ids=(ids := encoder(texts)), decoded=decoder(ids)
        )

    return_type = "struct<token_ids: array<int>, decoded: string>"
    return map_in_chunks(make_round_trip_func, sanitise_text(text), return_type)


def encode_documents(documents_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and SHA-256 digests of the ids and decoded text for each row.

    Duplicate rows and rows with a null id are encoded like any other. Additional columns are dropped.
    """
    encoded_df = documents_df.select(
        "doc_id", _round_trip("text", ranks).alias("both")
    ).select("doc_id", "both.*")
    return encoded_df.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, corpus_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and the digests of both results."""
    return encode_documents(
        read_table(spark, corpus_dir, "documents"), load_ranks(ranks_path)
    ).drop("token_ids")
