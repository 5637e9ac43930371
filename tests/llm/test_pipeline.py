import hashlib

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import bag, create_documents_df, with_conflicting_columns
from tillhouse.operators.frames import create_local_df


def test_each_filter_stage_drops_target_documents_with_few_false_positives(
    spark, sample_dir, sample_texts, tmp_path
):
    encoded_rows = run(spark, sample_dir, str(tmp_path)).collect()
    stage_outputs = [pq.read_table(tmp_path / name) for name, _ in STAGES[:-1]]
    assert all(
        table.column_names == pq.read_schema(f"{sample_dir}/documents.parquet").names
        for table in stage_outputs
    )
    toxicity_filtered_ids, deduplicated_ids, decontaminated_ids = (
        set(table["doc_id"].to_pylist()) for table in stage_outputs
    )
    assert (
        set(sample_texts)
        > toxicity_filtered_ids
        > deduplicated_ids
        > decontaminated_ids
    )

    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    non_toxic_ids, toxic_ids = (
        {row["doc_id"] for row in labels if row["toxic"] == label} for label in (0, 1)
    )
    assert len(toxic_ids & toxicity_filtered_ids) <= 0.35 * len(toxic_ids) and len(
        non_toxic_ids - toxicity_filtered_ids
    ) <= 0.01 * len(non_toxic_ids)

    assert (
        len({sample_texts[doc_id] for doc_id in deduplicated_ids})
        == len(deduplicated_ids)
        >= 0.75 * len(toxicity_filtered_ids)
    )
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    assert decontaminated_ids == {
        doc_id
        for doc_id in deduplicated_ids
        if not any(item in sample_texts[doc_id] for item in items)
    }
    expected_digests = {
        doc_id: hashlib.sha256(sample_texts[doc_id].encode()).hexdigest()
        for doc_id in decontaminated_ids
    }
    assert {row.doc_id: row.decoded_sha256 for row in encoded_rows} == expected_digests


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (None, None)]], ids=["no rows", "no text"]
)
def test_empty_tables_and_texts_pass_through(spark, corpus, rows):
    labels_df = create_local_df(
        spark, [(doc_id, 1) for doc_id, _ in rows], "doc_id long, toxic int"
    )
    benchmark_df = create_local_df(spark, rows, "item_id long, text string")
    corpus_dir = corpus(
        documents=with_conflicting_columns(create_documents_df(spark, rows)),
        labels=labels_df,
        benchmark=benchmark_df,
    )
    assert bag(run(spark, corpus_dir).select("doc_id", "token_ids")) == bag(
        (doc_id, []) for doc_id, _ in rows
    )
