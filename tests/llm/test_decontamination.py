import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    bag,
    create_documents_df,
    with_conflicting_columns,
    words,
)
from tillhouse.llm.decontamination import (
    benchmark_contamination,
    build_contamination_report,
    drop_contaminated,
    find_benchmark_passages,
)
from tillhouse.llm.simhash import HammingIndex, window_fingerprints
from tillhouse.operators.frames import create_local_df


def create_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string").coalesce(2)


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(1 << 64, size=200, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: rng.integers(radius + 3)])
        for _ in range(3000)
    ]
    queries = rng.choice(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert (
        HammingIndex(fingerprints, radius).search(queries).tolist() == expected.tolist()
    )


@pytest.mark.parametrize("width", [1, 40, 85, 86, 20_000])
def test_window_fingerprints_match_weighted_majority_vote(width):
    rng = np.random.default_rng(width)
    hashes = rng.integers(1 << 64, size=40_000, dtype=np.uint64) | 1
    weights = rng.choice(np.uint8([1, 3, 3]), 40_000)
    starts = np.unique(
        [0, 16_383, 16_384, 40_000 - width, *rng.integers(40_000 - width, size=8)]
    )
    votes = (
        2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    ) * weights[:, None]
    expected = np.packbits(
        [votes[start : start + width].sum(axis=0) > 0 for start in starts]
    ).view(np.uint64)
    assert (
        window_fingerprints(hashes, weights, {width: starts})[width].tolist()
        == expected.tolist()
    )


def test_finds_exact_matches_of_any_length_and_offset_across_multiple_passes(spark):
    rng = random.Random(1)
    items = {size: words(rng, size) for size in [*range(5, 70), 400]}
    cases = [
        (size, offset)
        for size in items
        for offset in (0, rng.randint(1, 9), rng.randint(10, 99))
    ]
    texts = [
        " ".join(words(rng, offset) + items[size] + words(rng, rng.choice([0, 30])))
        for size, offset in cases
    ]
    benchmark_df = create_benchmark_df(
        spark, [(size, " ".join(item)) for size, item in items.items()]
    )
    matches_df = find_benchmark_passages(
        create_documents_df(spark, enumerate(texts)), benchmark_df, index_bytes=9000
    )
    expected = [
        (doc_id, offset, size, 1.0, size) for doc_id, (size, offset) in enumerate(cases)
    ]
    assert bag(matches_df.drop("row_key")) == bag(expected)


def test_high_recall_for_passages_with_one_changed_word(spark):
    rng = random.Random(2)
    items = [words(rng, rng.randint(30, 60)) for _ in range(100)]
    texts = [
        " ".join([*words(rng, 50), *item[:15], "changed", *item[16:], *words(rng, 50)])
        for item in items
    ]
    benchmark_df = create_benchmark_df(spark, enumerate(map(" ".join, items)))
    matches_df = find_benchmark_passages(
        create_documents_df(spark, enumerate(texts)), benchmark_df
    )
    rows = matches_df.collect()
    assert len(rows) >= 97
    assert all(
        row.similarity == pytest.approx(1 - 5 / (len(items[row.doc_id]) - 4))
        for row in rows
    )


def find_matches_brute_force(texts, items, min_similarity):
    def count_shingles(tokens):
        return Counter(
            tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)
        )

    def sum_weights(shingle_counts):
        return sum(
            Fraction(count, item_frequencies[shingle])
            for shingle, count in shingle_counts.items()
        )

    item_frequencies = Counter(
        shingle for item in items for shingle in count_shingles(item)
    )
    for item_id, item in enumerate(items):
        item_shingles = count_shingles(item)
        for doc_id, text in enumerate(texts):
            size = min(len(item), len(text))
            overlaps = [
                sum_weights(item_shingles & count_shingles(text[start : start + size]))
                for start in range(len(text) - size + 1)
            ]
            if (
                similarity := float(max(overlaps) / sum_weights(item_shingles))
            ) >= min_similarity:
                yield doc_id, overlaps.index(max(overlaps)), size, similarity, item_id


@pytest.mark.parametrize("least", [0.75, 0.4])
def test_edited_passage_search_matches_brute_force(spark, least):
    # Synthetic passages: items with a span replaced, inserted or deleted, truncated items, and two truncated copies.
    rng = random.Random(5)
    template = words(rng, 12)
    items = [*(words(rng, size) for size in (5, 8, 16, 40, 59)), words(rng, 3) * 8]
    items += [template + words(rng, 14) for _ in range(4)]
    passages = []
    for item in items:
        for span_len in range(1, 16):
            pos = rng.randrange(len(item))
            filler = words(rng, span_len)
            passages += [
                item[:pos] + filler + item[pos + span_len :],
                item[:pos] + filler + item[pos:],
                item[:-span_len],
                item[span_len:],
            ]
            passages += [
                item[:pos] + item[pos + span_len :],
                item[:-span_len] + filler * 5 + item[rng.randint(0, span_len) :],
            ]
    texts = [
        words(rng, rng.choice([0, 3, 20])) + passage + words(rng, rng.choice([0, 20]))
        for passage in passages
    ]
    benchmark_df = create_benchmark_df(spark, enumerate(map(" ".join, items)))
    matches_df = find_benchmark_passages(
        create_documents_df(spark, enumerate(map(" ".join, texts))), benchmark_df, least
    )
    expected = bag(find_matches_brute_force(texts, items, least))
    assert any(similarity == least for *_, similarity, _ in expected)
    assert bag(matches_df.drop("row_key")) == expected


def test_items_shorter_than_shingle_require_full_match(spark):
    items = ["Zebu", "red fox", "name three rivers", "what is six squared", "?!", ""]
    texts = [
        "a zebu, a RED\nfox",
        "Name three rivers.",
        "so what is six squared?",
        "zebus red",
        "fox what is six",
        "?!",
    ]
    matches_df = find_benchmark_passages(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, enumerate(items)),
    )
    assert bag(matches_df.drop("row_key")) == [
        (0, 1, 1, 1.0, 0),
        (0, 3, 2, 1.0, 1),
        (1, 0, 3, 1.0, 2),
        (2, 1, 4, 1.0, 3),
    ]


def test_finds_embedded_items_in_scripts_without_spaces(spark):
    items = [
        "法国的首都是哪一座城市",
        "いちばん高い山はどれですか",
        "แม่น้ำสายใดยาวที่สุด",
    ]
    texts = [
        f"请问{items[0]}呢",
        f"では{items[1]}と聞いた",
        f"ถามว่า{items[2]}ครับ",
        "法国的首都很美",
    ]
    matches_df = find_benchmark_passages(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, enumerate(items)),
    )
    assert bag(matches_df.select("doc_id", "item_id", "similarity")) == [
        (0, 0, 1.0),
        (1, 1, 1.0),
        (2, 2, 1.0),
    ]


def test_shared_template_is_not_flagged_as_contamination(spark):
    rng = random.Random(3)
    template = words(rng, 40)
    items = [" ".join(template + words(rng, 6)) for _ in range(12)]
    docs_df = create_documents_df(
        spark, [(1, " ".join(template + words(rng, 6))), (2, items[7])]
    )
    matches_df = find_benchmark_passages(
        docs_df, create_benchmark_df(spark, enumerate(items))
    )
    assert bag(matches_df.select("doc_id", "item_id")) == [(2, 7)]


def test_edge_case_rows_are_evaluated_independently(spark):
    rng = random.Random(4)
    item = words(rng, 20)
    long_text = " ".join(words(rng, 200_000))
    text = " ".join(item)
    edge_case_rows = [row for row in enumerate(EDGE_CASE_TEXTS) if row != (4, "word")]
    clean_rows = [
        *edge_case_rows,
        (None, "harmless"),
        (20, " ".join(item[:10])),
        (21, " ".join(item[10:])),
    ]
    contaminated_rows = [
        (None, text),
        (4, text),
        (30, "“" + ",\n".join(item).upper() + "”"),
        *[(31, f"{long_text} {text}")] * 2,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*clean_rows, (4, "word"), *contaminated_rows])
    )
    benchmark_df = create_benchmark_df(
        spark, [(1, text), (1, text), (None, text), (2, None), (3, "word")]
    )
    matches_df = find_benchmark_passages(docs_df, benchmark_df)
    assert bag(drop_contaminated(docs_df, matches_df)) == bag(
        with_conflicting_columns(create_documents_df(spark, clean_rows))
    )
    expected = [(doc_id, False, 0.0, []) for doc_id, _ in clean_rows] + [
        (doc_id, True, 1.0, [None, 1]) for doc_id, _ in contaminated_rows
    ]
    expected.append((4, True, 1.0, [3]))
    assert bag(build_contamination_report(docs_df, matches_df).drop("passages")) == bag(
        expected
    )


def test_empty_benchmark_returns_no_matches(spark):
    assert (
        find_benchmark_passages(
            create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)),
            create_benchmark_df(spark, []),
        ).collect()
        == []
    )


def test_sample_contamination_matches_substring_search(spark, sample_dir, sample_texts):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    expected = [
        (doc_id, [item["item_id"] for item in items if item["text"] in text])
        for doc_id, text in sample_texts.items()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert bag(
        benchmark_contamination(spark, sample_dir).select("doc_id", "item_ids")
    ) == bag(expected)
