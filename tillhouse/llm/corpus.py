"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet, including any additional columns.

    The tables are ``documents`` (doc_id, text), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text)
    and ``labels`` (doc_id, toxic).
    """
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return coalesce(make_valid_utf8(text), lit(""))
