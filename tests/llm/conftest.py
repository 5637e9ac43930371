"""Shared input fixtures for the corpus tests."""

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture
def corpus(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new corpus directory as Parquet."""

    def write_corpus(**tables: DataFrame) -> str:
        corpus_dir = tmp_path_factory.mktemp("corpus")
        for name, df in tables.items():
            df.write.parquet(f"{corpus_dir}/{name}.parquet")
        return str(corpus_dir)

    return write_corpus
