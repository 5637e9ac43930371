import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    bag,
    create_documents_df,
    with_conflicting_columns,
)
from tillhouse.llm.corpus import resolve_tokenizer_path
from tillhouse.llm.token_counts import (
    TOKENIZER,
    count_tokens,
    token_counts,
    single_token_strings,
)


def test_counts_match_tokenizers_library(spark, corpus, sample_texts):
    rows = [
        *sample_texts.items(),
        *enumerate(EDGE_CASE_TEXTS),
        (None, " a" * 512),
        (None, " a" * 513),
        (7, "é x" * 50_000),
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    counts = map(
        len,
        tokenizer.encode_batch_fast(
            [text or "" for _, text in rows], add_special_tokens=False
        ),
    )
    expected = [
        (i, len((text or "").encode()), n, n > 512)
        for (i, text), n in zip(rows, counts, strict=True)
    ]
    counts_df = token_counts(
        spark,
        corpus(documents=with_conflicting_columns(create_documents_df(spark, rows))),
    )
    assert bag(counts_df.drop("n_direct")) == bag(expected)


def test_fast_path_excludes_vocab_entries_unreachable_by_merges(spark, tmp_path):
    vocab = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "ab", "bc", "abc"]
    merges = [("a", "b"), ("b", "c"), ("a", "bc")]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(vocab)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    assert {token for token in single_token_strings(tokenizer) if len(token) > 1} == {
        b"ab",
        b"bc",
    }
    counts_df = create_documents_df(spark, [(1, "abc"), (2, "bc")]).select(
        "doc_id", count_tokens("text", path).alias("counts")
    )
    assert bag(counts_df.select("doc_id", "counts.*")) == [(1, 2, 0), (2, 1, 1)]


def test_empty_table_returns_no_rows(spark, corpus):
    assert (
        token_counts(spark, corpus(documents=create_documents_df(spark, []))).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens("text", resolve_tokenizer_path("word_bpe_49k.json"))
