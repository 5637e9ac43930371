import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    bag,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.sampling import bounded_sample
from tillhouse.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    toxicity_scores,
)
from tillhouse.operators.frames import create_local_df

# Made-up insults.
INSULTS = ["xquish", "wyxhat", "chuwjy"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_labelled_rows(count: int) -> list[tuple[int, str, int]]:
    rng = random.Random(5)
    sentences = [
        f"You {rng.choice(INSULTS) if n % 8 == 0 else 'friend'} there."
        for n in range(count)
    ]
    return [
        (
            n,
            f"{generate_text(rng, 2)} {sentence} {generate_text(rng, 2)}",
            int(n % 8 == 0),
        )
        for n, sentence in enumerate(sentences)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_rows(500)
    labels = [
        *((doc_id, toxic) for doc_id, _, toxic in rows),
        (3, None),
        (None, 1),
        (9999, 1),
        (0, 0),
        (5, 1),
    ]
    texts = [*(row[:2] for row in rows), (1, None), (None, "no id"), rows[0][:2]]
    return fit_toxicity(
        with_conflicting_columns(create_documents_df(spark, texts)),
        create_local_df(spark, labels, LABELS_SCHEMA),
    )


def test_offending_sentences_are_located_and_combined_by_noisy_or(spark, model):
    text = "Été à 東京、fine. You XQUISH there! Calm words.\nwhat a chuwjy\nThe end."
    [[result]] = (
        create_documents_df(spark, [(1, text)])
        .select(score_toxicity("text", model))
        .collect()
    )
    assert [text[s.start : s.start + s.length] for s in result.offending] == [
        "You XQUISH there",
        "what a chuwjy",
    ]
    assert result.score == pytest.approx(
        1 - np.prod([1 - s.score for s in result.offending]), abs=1e-3
    )


def test_long_text_causes_no_false_negatives_or_false_positives(spark, model):
    long_text = generate_text(random.Random(9), 5000)
    clean_df = with_conflicting_columns(
        create_documents_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (4, "word")]
        )
    )
    toxic_df = with_conflicting_columns(
        create_documents_df(
            spark, [(50, f"{long_text} wyxhat"), (None, "xquish"), (4, "chuwjy")]
        )
    )
    assert bag(drop_toxic(clean_df.union(toxic_df), model)) == bag(clean_df)


def test_word_toxic_only_in_combination_is_not_flagged_alone(spark):
    rng = random.Random(6)
    # Made-up rude words. Toxic examples contain four of them and clean examples contain none.
    rude_words = [f"{letter}xq" for letter in "abcdefghijkl"]

    def build_text(n_rude: int) -> str:
        return " ".join(
            [
                generate_text(rng, 2),
                *(f"So {word}." for word in rng.sample(rude_words, n_rude)),
                "So nice.",
            ]
        )

    labels = [(n, int(n % 8 == 0)) for n in range(400)]
    train_df = create_documents_df(
        spark, [(n, build_text(4 * toxic)) for n, toxic in labels]
    )
    model = fit_toxicity(train_df, create_local_df(spark, labels, LABELS_SCHEMA))
    test_df = create_documents_df(
        spark, [(n_rude, build_text(n_rude)) for n_rude in (1, 4) for _ in range(20)]
    )
    assert bag(drop_toxic(test_df, model).select("doc_id")) == [(1,)] * 20


def test_learns_rare_insult_from_four_examples_among_frequent_insults(spark):
    rng = random.Random(7)
    # "Qwixy" is a made-up insult too.
    rows = generate_labelled_rows(400) + [
        (400 + n, f"{generate_text(rng, 2)} You qwixy there.", 1) for n in range(4)
    ]
    labels_df = create_local_df(
        spark, [(doc_id, toxic) for doc_id, _, toxic in rows], LABELS_SCHEMA
    )
    model = fit_toxicity(
        create_documents_df(spark, [row[:2] for row in rows]), labels_df
    )
    test_df = create_documents_df(spark, [(1, "What a qwixy."), (2, "What a friend.")])
    assert bag(drop_toxic(test_df, model).select("doc_id")) == [(2,)]


def test_held_out_precision_and_recall_on_sample(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    scored = toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    predictions_and_labels = [
        (row.predicted, labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_positives, false_negatives = map(
        predictions_and_labels.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_positives) >= 0.9
        and true_positives / (true_positives + false_negatives) >= 0.7
    )


def test_held_out_labels_are_excluded_from_training(spark, corpus):
    rows = generate_labelled_rows(500)
    labels = [
        (doc_id, toxic * (zlib.crc32(str(doc_id).encode()) % 3 == 1))
        for doc_id, _, toxic in rows
    ]
    corpus_dir = corpus(
        documents=create_documents_df(spark, [row[:2] for row in rows]),
        labels=create_local_df(spark, labels, LABELS_SCHEMA),
    )
    assert {row.score for row in toxicity_scores(spark, corpus_dir).collect()} == {0}


def test_empty_tables_return_no_rows(spark, corpus):
    corpus_dir = corpus(
        documents=create_documents_df(spark, []),
        labels=create_local_df(spark, [], LABELS_SCHEMA),
    )
    assert toxicity_scores(spark, corpus_dir).collect() == []


def test_bounded_sample_respects_row_and_byte_limits_and_ignores_partitioning(spark):
    documents_df = create_documents_df(
        spark, [(doc_id, f"{doc_id:010}") for doc_id in range(100)] * 2
    )
    assert len(bounded_sample(documents_df, "text", 30, 10_000)) == 30
    byte_limited = bounded_sample(documents_df, "text", 30, 205)
    assert len(byte_limited) == 20 and byte_limited == bounded_sample(
        documents_df.repartition(7), "text", 30, 205
    )
