import zlib
from itertools import accumulate, chain

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    bag,
    create_documents_df,
    with_conflicting_columns,
)
from tillhouse.llm.corpus import resolve_tokenizer_path
from tillhouse.llm.dac import (
    CHUNK_BITS,
    ArrayReader,
    DirectlyAddressableCodes,
    encode_codes,
)
from tillhouse.llm.token_files import (
    TOKENIZER,
    TokenFile,
    read_token_files,
    token_stream,
    lookup_tokens,
    write_token_files,
)
from tillhouse.operators.frames import create_local_df


def expected_stream(rows: list[tuple], tokenizer_name: str = TOKENIZER) -> list[tuple]:
    rows = sorted(
        rows,
        key=lambda row: (
            row[0] is not None,
            row[0],
            zlib.crc32((row[1] or "").encode()),
        ),
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    encoded_docs = [
        [*e.ids, 2]
        for e in tokenizer.encode_batch_fast(
            [text or "" for _, text in rows], add_special_tokens=False
        )
    ]
    return [
        (
            doc_id,
            end - len(token_ids),
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
            token_ids,
        )
        for (doc_id, _), token_ids, end in zip(
            rows, encoded_docs, accumulate(map(len, encoded_docs)), strict=True
        )
    ]


@pytest.mark.parametrize("chunk_bits", [CHUNK_BITS, (1, 1, 2, 4, 8, 8, 8)])
@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
def test_codes_round_trip_with_sequential_and_random_access(size, chunk_bits):
    rng = np.random.default_rng(size)
    values = (rng.integers(1 << 32, size=size) >> rng.integers(33, size=size)).astype(
        np.uint32
    )
    codes = DirectlyAddressableCodes(ArrayReader(encode_codes(values, chunk_bits)))
    positions = rng.permutation(size)
    assert codes.to_numpy().tolist() == values.tolist()
    assert codes.at(positions).tolist() == values[positions].tolist()
    with pytest.raises(IndexError):
        codes.at([size])


def test_single_chunk_values_encode_with_low_overhead():
    assert len(encode_codes(np.arange(100_000, dtype=np.uint32) % 256)) < 115_000


def test_sample_token_stream_matches_tokenizers_library(
    spark, sample_dir, sample_texts
):
    assert bag(token_stream(spark, sample_dir)) == bag(
        row[:4] for row in expected_stream(list(sample_texts.items()))
    )


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_across_tasks_and_files(
    spark, settings, tmp_path, sample_texts, name
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        (None, "no id"),
        (1, "word"),
        (9, "long " * 30_000),
    ]
    rows += list(sample_texts.items())[:40]
    output_dir = str(tmp_path / "out")
    expected = expected_stream(rows, name)
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    manifest = write_token_files(
        documents_df, output_dir, resolve_tokenizer_path(name), file_tokens=1500
    ).collect()
    assert len(manifest) > 8
    assert bag(read_token_files(spark, output_dir)) == bag(expected)

    stream = list(chain.from_iterable(row[-1] for row in expected))
    valid_positions = [*range(0, len(stream) - 1, 97), len(stream) - 1]
    positions_df = create_local_df(
        spark, zip([*valid_positions, 0, -1, len(stream), None]), "position long"
    )
    assert bag(lookup_tokens(positions_df, output_dir)) == bag(
        (position, stream[position]) for position in valid_positions
    )

    first_file = TokenFile(
        np.memmap(
            f"{output_dir}/tokens/{min(manifest, key=lambda row: row.start).file}",
            mode="r",
        )
    )
    assert first_file.document(0).tolist() == expected[0][-1]


def test_empty_table_returns_no_rows(spark, corpus):
    assert (
        token_stream(spark, corpus(documents=create_documents_df(spark, []))).collect()
        == []
    )
