import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lit, lpad, xxhash64

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    bag,
    create_documents_df,
    with_conflicting_columns,
)
from tillhouse.llm.sharding import (
    assign_shards,
    build_directory,
    hash_shards,
    write_shards,
)

SHARD_SIZE_LIMIT = 2000


def split_recursively(rows: list[tuple[str, int]], prefix: str = "") -> list[tuple]:
    size = sum(n_bytes for _, n_bytes in rows)
    if size <= SHARD_SIZE_LIMIT or len({bits for bits, _ in rows}) == 1:
        return (
            [
                (
                    int(f"1{prefix}", 2),
                    len(prefix),
                    prefix,
                    len(rows),
                    size,
                    size > SHARD_SIZE_LIMIT,
                )
            ]
            if rows
            else []
        )
    children = {
        child_prefix: [row for row in rows if row[0].startswith(child_prefix)]
        for child_prefix in (prefix + "0", prefix + "1")
    }
    return [
        shard
        for child_prefix, child_rows in children.items()
        for shard in split_recursively(child_rows, child_prefix)
    ]


def test_only_oversized_buckets_split(spark, tmp_path):
    rng = random.Random(1)
    sizes = [rng.choice([0, 5, 40, 300]) for _ in range(600)] + [
        SHARD_SIZE_LIMIT,
        SHARD_SIZE_LIMIT + 1,
        3 * SHARD_SIZE_LIMIT,
    ]
    documents_df = create_documents_df(spark, enumerate("x" * size for size in sizes))
    hashed_rows = documents_df.select(
        lpad(F.bin(xxhash64("doc_id")), 64, "0"), length("text")
    ).collect()
    directory_df = build_directory(
        documents_df, str(tmp_path / "directory"), SHARD_SIZE_LIMIT
    )
    assert bag(directory_df) == bag(split_recursively(hashed_rows))
    shard_stats_df = (
        assign_shards(documents_df, directory_df)
        .groupBy("shard_id")
        .agg(count("*"), F.sum(length("text")))
    )
    assert bag(shard_stats_df) == bag(
        directory_df.select("shard_id", "n_rows", "n_bytes")
    )


def test_writes_all_edge_case_rows_and_only_single_key_shards_are_oversized(
    spark, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(77, "repeated " * 9)] * 40,
        *[(None, f"nameless {n} " * 9) for n in range(60)],
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    stored_df, directory_df = write_shards(
        documents_df.withColumn("shard_id", lit("old")),
        str(tmp_path / "out"),
        SHARD_SIZE_LIMIT,
    )
    assert bag(stored_df.drop("shard_id")) == bag(documents_df)
    oversized_df = stored_df.select("doc_id", "shard_id").join(
        directory_df.filter("oversized"), "shard_id"
    )
    assert {row.doc_id for row in oversized_df.collect()} == {
        77,
        EDGE_CASE_TEXTS.index("a" * 3000),
    }


def test_empty_table_has_no_shards(spark, corpus):
    assert (
        hash_shards(spark, corpus(documents=create_documents_df(spark, []))).collect()
        == []
    )


def test_assigns_each_sample_document_to_one_shard_within_size_limit(
    spark, sample_dir, sample_texts
):
    assignments = hash_shards(spark, sample_dir, shard_bytes=200_000).collect()
    assert sorted(row.doc_id for row in assignments) == sorted(sample_texts)
    assert max(row.shard_bytes for row in assignments) <= 200_000


def test_size_limit_must_be_positive(spark, tmp_path):
    with pytest.raises(ValueError, match="one byte"):
        build_directory(create_documents_df(spark, []), str(tmp_path / "directory"), 0)
