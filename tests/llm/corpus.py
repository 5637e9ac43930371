"""Synthetic test corpora, including edge cases that every operator must handle."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.frames import create_local_df

# Synthetic test data: blank, multilingual and deliberately pathological texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "word",
    "  two  spaces \n\n and\ttabs\xa0 \u2003 wide\u3000 \x1c \x85 \u2028 end ",
    "It's they'll DON'T 'quoted' 12345 6.5e-7 ...!!! <|endoftext|> x<|endoftext|>'s  <|endoftext|> ",
    "naïve café été à İstanbul ǅ ß 漢字かな、한국어。 русский عربي 👩\u200d👩\u200d👧 e\u0301",
    "nul\x00byte \x7f \ufffd \ufeff",
    "a" * 3000,
    " " * 700 + "x",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row key count digest address slot depth lowest n_bytes row_key found_id component_id a.b".split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def sentence(rng: random.Random, min_words: int = 4, max_words: int = 14) -> str:
    return " ".join(words(rng, rng.randint(min_words, max_words))).capitalize() + "."


def generate_text(rng: random.Random, n_paragraphs: int = 3) -> str:
    return "\n".join(
        " ".join(sentence(rng) for _ in range(rng.randint(1, 4)))
        for _ in range(n_paragraphs)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])


def bag(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` for a null-safe ordering."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
