import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    bag,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.merkle import compare_versions, fingerprint_documents
from tillhouse.operators.frames import create_local_df


def split_paragraphs(text: str | None) -> list[list[str]]:
    return [
        re.findall(r"[^.!?]*[.!?]+\s*|[^.!?]+", line, re.ASCII)
        for line in re.findall(r".*\n|.+", text or "")
    ]


def compute_root_hash(text: str | None) -> str:
    def hash_node(level: bytes, children: list[bytes]) -> bytes:
        return hashlib.sha256(level + b":" + b"".join(children)).digest()

    sections = [[]]
    for sentences in split_paragraphs(text):
        sections[-1].append(
            hash_node(
                b"paragraph",
                [hash_node(b"sentence", [sentence.encode()]) for sentence in sentences],
            )
        )
        if sections[-1][-1][0] < 32 or not "".join(sentences).encode().strip():
            sections.append([])
    return hash_node(
        b"document", [hash_node(b"section", section) for section in sections if section]
    ).hex()


def compare_text_pairs(spark, pairs: list[tuple]) -> list:
    pairs_df = create_local_df(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id long, old string, new string",
    )
    return sorted(compare_versions(pairs_df, "old", "new").collect())


def test_root_hashes_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "word",
        *(generate_text(random.Random(seed), 40) for seed in range(5)),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts])
    )
    assert bag(fingerprint_documents(docs_df).select("text", "fingerprint")) == bag(
        (t, compute_root_hash(t)) for t in texts
    )
    assert fingerprint_documents(create_documents_df(spark, [])).collect() == []


def test_root_hashes_match_iff_texts_are_equal(spark):
    texts = [
        None,
        "",
        "\n",
        "a",
        "a\n",
        "a\n\n",
        "A",
        "a. b.",
        "a.  b.",
        "a.\nb.",
        "b.\na.",
        "a.\na.\n",
    ]
    pairs = [(old, new) for old in texts for new in texts]
    assert [row.equal for row in compare_text_pairs(spark, pairs)] == [
        (old or "") == (new or "") for old, new in pairs
    ]


def test_locates_edits_in_long_text(spark):
    lines = [f"Line {i} starts. It ends {i}.\n" for i in range(20_000)]
    edited_lines = [
        *lines[:7],
        "Brand new.\n",
        *lines[7:15_000],
        "Line 15000 starts. Other end.\n",
        *lines[15_001:],
    ]
    [row] = compare_text_pairs(spark, [("".join(lines), "".join(edited_lines))])
    assert bag(row.removed) == [(15_000, 1, 15)]
    assert list(map(tuple, row.added)) == [(7, 0, 11), (15_001, 1, 11)]


def test_similarity_is_sentence_overlap_ratio_including_duplicates(spark):
    rng = random.Random(3)
    fragments = ["One. ", "Two!", "\n", "\n", "Thrée? ", "four "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(200)]
    pairs = [
        *zip(texts, reversed(texts), strict=True),
        ("", None),
        ("a", None),
        ("same", "same"),
    ]
    for row, pair in zip(compare_text_pairs(spark, pairs), pairs, strict=True):
        old, new = (
            Counter(sentence for line in split_paragraphs(text) for sentence in line)
            for text in pair
        )
        max_length = max(len(text or "") for text in pair)
        assert row.likeness == pytest.approx(
            len("".join((old & new).elements())) / max_length if max_length else 1
        )
        assert (len(row.removed), len(row.added)) == (
            (old - new).total(),
            (new - old).total(),
        )
