"""Small helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation. Unlike one built from a list, it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, adding each one's name as the leading column ``tag_col``."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown. Use for expensive columns filtered on later.

    Spark pushes a filter below a projection by inlining the projected expression into each predicate,
    which re-evaluates every regular expression. It never pushes a filter below the generator it depends on.
    """
    unchanged_columns = [name for name in df.columns if name not in columns]
    new_columns = [name for name in columns if name not in df.columns]
    return df.select(
        *unchanged_columns, inline(array(struct(*alias_columns(columns))))
    ).select(*df.columns, *new_columns)


def with_zero_counts(counts_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Sum ``counts_df`` grouped by the columns of ``expected_df``, filling missing expected groups with zeros."""
    count_columns = [
        name for name in counts_df.columns if name not in expected_df.columns
    ]
    zeros_df = expected_df.withColumns({name: lit(0) for name in count_columns})
    return (
        counts_df.unionByName(zeros_df)
        .groupBy(*expected_df.columns)
        .agg(*[F.sum(c).alias(c) for c in count_columns])
    )
