"""Run one corpus job and save its result: ``python -m tillhouse.llm JOB CORPUS_DIR OUTPUT_DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.llm.bpe import bpe_round_trip
from tillhouse.llm.decontamination import benchmark_contamination
from tillhouse.llm.html_extraction import page_texts
from tillhouse.llm.jaccard_join import jaccard_components
from tillhouse.llm.licenses import license_scan
from tillhouse.llm.merkle import document_fingerprints
from tillhouse.llm.sharding import hash_shards
from tillhouse.llm.token_counts import token_counts
from tillhouse.llm.token_files import token_stream
from tillhouse.llm.toxicity import toxicity_scores
from tillhouse.session import build_session

JOBS = (
    page_texts,
    toxicity_scores,
    license_scan,
    benchmark_contamination,
    jaccard_components,
    document_fingerprints,
    token_counts,
    bpe_round_trip,
    token_stream,
    hash_shards,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job, writing its result to ``OUTPUT_DIR/result`` and any generated files to ``OUTPUT_DIR/files``."""
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm",
        description="Prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("corpus_dir", help="a folder with the corpus's tables")
        subparser.add_argument("output_dir", help="a new folder")
    args = parser.parse_args(argv)
    writes_files = "folder" in inspect.signature(args.job).parameters
    job_kwargs = {"folder": f"{args.output_dir}/files"} if writes_files else {}
    result = args.job(spark or build_session(), args.corpus_dir, **job_kwargs)
    result.write.parquet(f"{args.output_dir}/result")


if __name__ == "__main__":
    main()
