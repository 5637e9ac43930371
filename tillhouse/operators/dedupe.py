"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first


def newest_first() -> Column:
    """Return a sort expression for ``modified_at`` descending, with nulls first."""
    return desc_nulls_first("modified_at")


def keep_first(
    df: DataFrame, key: str, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``.

    Ties are broken by all non-key columns, left to right, ascending with nulls last, so the result doesn't
    depend on row order or task retries. Spark applies ``row_number = 1`` before the shuffle (a partial
    ``WindowGroupLimit``), so each task shuffles only one candidate per key, even for hot keys.
    """
    tie_breakers = [asc_nulls_last(name) for name in df.columns if name != key]
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*order_by, *tie_breakers)
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def keep_latest(df: DataFrame, key: str) -> DataFrame:
    """Return the latest row per key by ``modified_at``, breaking ties as in ``keep_first``."""
    return keep_first(df, key, [newest_first()])
