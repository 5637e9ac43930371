import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    bag,
    create_documents_df,
    with_conflicting_columns,
    words,
)
from tillhouse.llm.arrays import counts_to_offsets
from tillhouse.llm.expected_sql import SHINGLE_COMPONENTS
from tillhouse.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    cluster_near_duplicates,
)
from tillhouse.llm.pigeonhole import (
    INDEXED,
    PROBES,
    SKETCH_BITS,
    Frequencies,
    signature_entries,
    sketch_slots,
)
from tillhouse.llm.words import ShingleSets, shingle_sets, split_on_whitespace


def find_components_brute_force(
    rows: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for _, text in rows
    ]
    sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    doc_shingles = [
        (doc_id, shingles) for (doc_id, _), shingles in zip(rows, sets, strict=True)
    ]
    components = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in combinations(doc_shingles, 2):
        if (
            a
            and None not in (id_a, id_b)
            and components[id_a] != components[id_b]
            and 100 * len(a & b) >= threshold_pct * len(a | b)
        ):
            low, high = sorted((components[id_a], components[id_b]))
            components = {
                doc_id: low if component == high else component
                for doc_id, component in components.items()
            }
    return [
        (doc_id, len(shingles), components[doc_id]) for doc_id, shingles in doc_shingles
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randint(0, 2)] = words(rng, rng.randint(0, 2))
    return edited


def generate_near_duplicate_corpus(rng: random.Random) -> list[tuple]:
    """Generate edit chains and a dense cluster that straddle the threshold, plus short texts with a shared passage."""
    passage = words(rng, 40)
    cluster_base = words(rng, 90)
    texts = [passage + words(rng, rng.randint(0, 25)) for _ in range(120)]
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(0, 5)) for _ in range(150)
    ]
    for _ in range(40):
        texts.append(words(rng, rng.choice([1, 4, 6, 9, 20, 36, 70, 130, 270])))
        for _ in range(rng.randint(0, 6)):
            texts.append(
                apply_random_edits(
                    rng, texts[-1], rng.randint(0, len(texts[-1]) // 25 + 1)
                )
            )
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts), -20))


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
@pytest.mark.parametrize("hash_bits", [64, 58, 20])
def test_sets_at_threshold_share_signature_regardless_of_frequencies_and_hash_skew(
    percent, hash_bits
):
    rng = np.random.default_rng(percent)
    frequencies = Frequencies(
        rng.integers(20, size=1 << SKETCH_BITS, dtype=np.uint8), 12
    )
    for _ in range(300):
        union = rng.permutation(
            np.unique(
                rng.integers(1 << hash_bits, size=rng.integers(1, 150), dtype=np.uint64)
            )
        )
        n_differences = len(union) * (100 - percent) // 100
        split_index = rng.integers(n_differences + 1)
        pair = np.sort(union[split_index:]), np.sort(
            union[: len(union) - n_differences + split_index]
        )
        sets = ShingleSets(
            np.concatenate(pair), counts_to_offsets(list(map(len, pair)))
        )
        signatures, set_ids, roles = signature_entries(sets, percent, frequencies)
        probes, index = (
            [set(signatures[(set_ids == i) & (roles & role > 0)]) for i in (0, 1)]
            for role in (PROBES, INDEXED)
        )
        assert probes[0] & index[1] or probes[1] & index[0]


def test_probes_avoid_high_frequency_shingles():
    rng = random.Random(2)
    passage = words(rng, 100)
    sets = shingle_sets(
        split_on_whitespace(
            pa.array([" ".join(passage + words(rng, 100)) for _ in range(50)])
        ),
        5,
    )
    shingles, counts = np.unique(sets.hashes, return_counts=True)

    def count_shared_probes(counts: np.ndarray) -> int:
        signatures, _, roles = signature_entries(
            sets, 75, Frequencies.from_counts(sketch_slots(shingles), counts)
        )
        unique_signatures, posting_counts = np.unique(signatures, return_counts=True)
        return len(
            np.intersect1d(
                unique_signatures[posting_counts > 1], signatures[roles & PROBES > 0]
            )
        )

    assert count_shared_probes(counts) == 0 < count_shared_probes(np.ones_like(counts))


@pytest.mark.parametrize(
    ("width", "percent", "block_bytes"), [(5, 75, 12_000), (2, 60, 1 << 20)]
)
def test_clusters_match_brute_force(spark, width, percent, block_bytes):
    rows = generate_near_duplicate_corpus(random.Random(width))
    rows += [
        *enumerate(EDGE_CASE_TEXTS * 2, 1000),
        (None, rows[0][1]),
        rows[1],
        (rows[2][0], rows[3][1]),
        (2000, "WORD"),
    ]
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows)),
        width,
        percent,
        block_bytes,
    )
    assert bag(clusters_df) == bag(find_components_brute_force(rows, width, percent))


def test_thousands_of_near_duplicates_form_one_cluster(spark):
    original = " ".join(words(random.Random(4), 40))
    clusters_df = cluster_near_duplicates(
        create_documents_df(
            spark, [(doc_id, f"{original} {doc_id}") for doc_id in range(6000)]
        )
    )
    assert bag(clusters_df.groupBy("n_shingles", "component_id").count()) == [
        (37, 0, 6000)
    ]


def test_sample_components_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert bag(jaccard_components(spark, sample_dir)) == bag(
            connection.sql(SHINGLE_COMPONENTS).fetchall()
        )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = " ".join(words(random.Random(6), 60))
    expected_rows = [
        (1, text),
        (5, "alone"),
        (6, None),
        (7, ""),
        (None, text),
        (8, "a"),
    ]
    duplicate_rows = [(1, text), (2, text), (3, f"{text} more"), (8, "b")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            create_documents_df(spark, duplicate_rows + expected_rows)
        )
    )
    assert bag(deduplicated_df) == bag(
        with_conflicting_columns(create_documents_df(spark, expected_rows))
    )


def test_rejects_threshold_below_50_percent(spark):
    with pytest.raises(ValueError, match="between 50 and 100"):
        cluster_near_duplicates(create_documents_df(spark, []), percent=30)
