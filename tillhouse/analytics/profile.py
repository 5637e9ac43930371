"""Column profiling based on value counts.

A single scan counts the values of all columns, with partial aggregation before the shuffle. All statistics,
including exact distinct counts, are derived from those counts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    posexplode,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    NumericType,
    StructField,
    TimestampType,
)

from tillhouse.functions.dates import SECONDS_PER_DAY
from tillhouse.operators.frames import create_local_df
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.sources.inputs import read_mart

ID = "id"
TIME = "time"
NUMBER = "number"
TEXT = "text"
TOP_VALUES_LIMIT = 10


def classify_column(field: StructField) -> str:
    """Classify a column as id, time, number or text for profiling."""
    if isinstance(field.dataType, TimestampType | DateType):
        return TIME
    if isinstance(field.dataType, NumericType):
        return ID if field.name.endswith("_id") else NUMBER
    return TEXT


def get_typed_value(field: StructField) -> tuple[str, Column]:
    """Return the name of the value column that stores this field losslessly, and the expression to store.

    Dates and timestamps are converted to epoch microseconds.
    """
    if isinstance(field.dataType, TimestampType):
        return "integer", unix_micros(field.name)
    if isinstance(field.dataType, DateType):
        return "integer", unix_date(field.name).cast("long") * (
            SECONDS_PER_DAY * 1_000_000
        )
    if isinstance(field.dataType, IntegralType):
        return "integer", col(field.name)
    return ("real" if isinstance(field.dataType, FractionalType) else "text"), col(
        field.name
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Return ``n_rows`` per ``column_name`` and value, with the value stored in ``integer``, ``real`` or ``text``."""

    def to_struct(field: StructField) -> Column:
        target_col, value = get_typed_value(field)
        col_types = {"integer": "long", "real": "double", "text": "string"}
        return struct(
            *[
                (value if c == target_col else lit(None)).cast(t).alias(c)
                for c, t in col_types.items()
            ]
        )

    exploded_df = df.select(
        posexplode(array(*map(to_struct, df.schema))).alias("index", "cell")
    )
    counts_df = (
        exploded_df.select("index", "cell.*")
        .groupBy("index", "integer", "real", "text")
        .count()
    )
    column_name = lit(df.columns)[col("index")]
    return counts_df.select(
        column_name.alias("column_name"),
        "integer",
        "real",
        "text",
        col("count").alias("n_rows"),
    )


def value_as_text() -> Column:
    """Return the value of a ``value_counts`` row as a string."""
    return coalesce("text", col("integer").cast("string"), col("real").cast("string"))


def value_as_number() -> Column:
    """Return the value of a ``value_counts`` row as a double."""
    return coalesce("real", col("integer").cast("double"))


def weighted_mean(value: Column) -> Column:
    """Return an aggregate expression for the mean of non-null values, weighted by ``n_rows``."""
    return F.sum(value * col("n_rows")) / F.sum(when(value.isNotNull(), col("n_rows")))


def summarise_columns(df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Compute one row of summary statistics per column of ``df`` from its ``value_counts``."""
    has_value = isnotnull("integer") | isnotnull("real") | isnotnull("text")
    number = value_as_number()
    length = F.length("text")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_rows")))

    count_aggs = {
        "n_rows": F.sum("n_rows"),
        "n_null": count_rows_where(~has_value),
        "n_distinct": count_if(has_value),
        "n_once": count_if(has_value & (col("n_rows") == 1)),
        "n_zero": count_rows_where(number == 0),
    }
    aggs_by_kind = {
        NUMBER: {
            "min_value": F.min(number),
            "max_value": F.max(number),
            "mean": weighted_mean(number),
        },
        TEXT: {
            "min_length": F.min(length),
            "max_length": F.max(length),
            "mean_length": weighted_mean(length),
        },
        TIME: {"min_time": F.min("integer"), "max_time": F.max("integer")},
    }
    agg_exprs = [
        expr.alias(name)
        for aggs in (count_aggs, *aggs_by_kind.values())
        for name, expr in aggs.items()
    ]
    column_kinds = [(field.name, classify_column(field)) for field in df.schema]
    columns_df = create_local_df(
        df.sparkSession, column_kinds, "column_name string, kind string"
    )
    stats_df = columns_df.join(
        counts_df.groupBy("column_name").agg(*agg_exprs), "column_name", "left"
    )

    def mask_by_kind(kind: str, name: str) -> Column:
        return when(
            col("kind") == kind, timestamp_micros(name) if kind == TIME else col(name)
        )

    masked_stats = {
        name: mask_by_kind(kind, name)
        for kind, aggs in aggs_by_kind.items()
        for name in aggs
    }
    return stats_df.fillna(0, list(count_aggs)).withColumns(
        {"n_zero": mask_by_kind(NUMBER, "n_zero"), **masked_stats}
    )


def get_top_values(counts_df: DataFrame, size: int = TOP_VALUES_LIMIT) -> DataFrame:
    """Return the most frequent non-null values per column, breaking ties by ascending string value."""
    values_df = counts_df.select(
        "column_name", value_as_text().alias("value"), "n_rows"
    ).filter(isnotnull("value"))
    ranked_df = top_n_per_group(
        values_df, "column_name", [desc("n_rows"), "value"], size
    )
    return ranked_df.select("column_name", "position", "value", "n_rows")


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every mart column: nulls, exact distinct counts, zeros, ranges and text lengths."""
    mart = read_mart(spark, source_dir)
    return summarise_columns(mart, value_counts(mart))


def profile_top_values(
    spark: SparkSession, source_dir: str, *, size: int = TOP_VALUES_LIMIT
) -> DataFrame:
    """List the most frequent values of each string and integer mart column, with their share of rows."""
    mart = read_mart(spark, source_dir)
    discrete_df = mart.select(
        *[
            name
            for name, data_type in mart.dtypes
            if data_type in ("string", "int", "bigint")
        ]
    )
    share = col("n_rows") / mart.agg(count("*")).scalar()
    return get_top_values(value_counts(discrete_df), size).withColumn("share", share)
