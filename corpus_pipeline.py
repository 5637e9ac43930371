"""Training corpus pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage consumes the full output of the previous stage. Filter stages preserve all input columns and never
drop a row because its text is null or empty. An empty input table produces an empty output table.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.bpe import encode_documents, load_ranks
from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import drop_contaminated, find_benchmark_passages
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.toxicity import fit_corpus_model, drop_toxic
from tillhouse.sources.storage import get_shared_root, make_unique_path, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, fit_corpus_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table."""
    return drop_contaminated(
        docs, find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs, with a hash of the decoded text to verify a lossless round trip."""
    return encode_documents(docs, load_ranks())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each writes Parquet to a subdirectory of a new ``output_dir``."""
    output_dir = output_dir or make_unique_path(get_shared_root(spark), "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
