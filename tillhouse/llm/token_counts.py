"""Exact token counts with a fast path for single-token strings.

A vocabulary entry doesn't necessarily encode to one token, because the BPE merges may never produce it. Every
entry is therefore encoded once before the job, and those that yield a single token are kept. A pre-token in that
set counts as 1 directly; only the others go through BPE merging.
"""

import struct
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from tillhouse.llm.arrays import to_struct_array, map_in_chunks, row_sums
from tillhouse.llm.byte_level import (
    BpeMerger,
    token_to_bytes,
    is_plain_byte_level,
    load_tokenizer_json,
)
from tillhouse.llm.corpus import read_table, resolve_tokenizer_path, sanitise_text
from tillhouse.llm.pre_tokens import CHUNKED_PIECE_BYTES, PreTokenCache

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# Packs a pre-token's total token count and its fast-path token count.
_pack_counts = partial(struct.pack, "II")


def single_token_strings(tokenizer: Tokenizer) -> frozenset[bytes]:
    """Return the vocabulary entries that BPE encodes as a single token."""
    tokenize = tokenizer.model.tokenize
    return frozenset(
        token_to_bytes(entry)
        for entry in tokenizer.get_vocab(False)
        if len(tokenize(entry)) == 1
    )


def _make_token_counter(
    definition: str, proven: frozenset[bytes]
) -> Callable[[pa.Array], pa.Array]:
    merger = BpeMerger(definition)
    single_token_counts = _pack_counts(1, 1)

    def count_pre_tokens(pre_tokens: list[bytes]) -> list[bytes]:
        _, offsets = merger(
            [pre_token for pre_token in pre_tokens if pre_token not in proven]
        )
        merged_counts = iter(np.diff(offsets).tolist())
        return [
            (
                single_token_counts
                if pre_token in proven
                else _pack_counts(next(merged_counts), 0)
            )
            for pre_token in pre_tokens
        ]

    cache = PreTokenCache(
        count_pre_tokens, dict.fromkeys(merger.added, single_token_counts)
    )

    def count_texts(texts: pa.Array) -> pa.Array:
        counts, offsets = cache(texts)
        n_tokens, n_direct = (
            row_sums(column, offsets // 2) for column in np.reshape(counts, (-1, 2)).T
        )
        return to_struct_array(n_tokens=n_tokens, n_direct=n_direct)

    return count_texts


def count_tokens(text: Column | str, tokenizer_path: str) -> Column:
    """Return a struct of ``n_tokens`` and ``n_direct``, the number of those tokens that skipped BPE merging.

    The count matches the ``tokenizers`` library with no truncation and no special tokens added. A special token
    within the text counts as one token. A null or empty text has zero tokens.
    """
    definition = load_tokenizer_json(tokenizer_path)
    if not is_plain_byte_level(definition):
        raise ValueError(
            f"{tokenizer_path} is not a byte-level BPE tokenizer with the usual split"
        )
    counter_factory = partial(
        _make_token_counter,
        definition,
        single_token_strings(Tokenizer.from_str(definition)),
    )
    return map_in_chunks(
        counter_factory,
        sanitise_text(text),
        "struct<n_tokens: long, n_direct: long>",
        CHUNKED_PIECE_BYTES,
    )


def token_counts(
    spark: SparkSession,
    corpus_dir: str,
    tokenizer_path: str | None = None,
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those with more than ``limit`` tokens."""
    counts_df = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        octet_length(sanitise_text("text")).cast("long").alias("n_bytes"),
        count_tokens("text", tokenizer_path or resolve_tokenizer_path(TOKENIZER)).alias(
            "counts"
        ),
    )
    over_limit = (col("counts.n_tokens") > limit).alias("over_limit")
    return counts_df.select(
        "doc_id", "n_bytes", "counts.n_tokens", over_limit, "counts.n_direct"
    )
