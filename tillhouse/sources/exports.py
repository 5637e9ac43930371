"""Line-by-line reader and parser for the shop's CSV exports.

Spark's CSV reader repairs or drops malformed lines without reporting their line numbers. A source load must
account for every line, so exports are read as numbered lines and parsed with column expressions.

Fields are comma-delimited. A field fully enclosed in double quotes may contain commas and escaped (doubled)
quotes. Any other field is read literally, except that an unquoted ``\\N`` is null. Only a single trailing
carriage return is trimmed from each line.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    size,
    split,
    substr,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DecimalType, StructField, StructType

from tillhouse import schemas
from tillhouse.functions.conditions import all_of, modified_before_created
from tillhouse.functions.text import is_email, matches, spelled_gender
from tillhouse.operators.frames import with_columns_no_pushdown
from tillhouse.settings import EXPORT_UTC_OFFSET
from tillhouse.sources.inputs import find_input

HEADER = "header"
INVALID = "invalid"
VALID = "valid"

# The only fields that may be null in an export.
NULLABLE_FIELDS = ("billing_address", "product_name")

# Export formats for nulls, quoted fields, IDs, quantities and timestamps.
_NULL_MARKER = r"\N"
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_ID_PATTERN = r"-?[0-9]{1,18}"
_QUANTITY_PATTERN = r"[0-9]{1,9}"
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def read_text_blocks(
    reader: DataFrameReader | DataStreamReader, directory: str
) -> DataFrame:
    """Read a directory of text files, returning each line with its ``file_name`` and ``block`` start offset."""
    return reader.text(directory, lineSep="\n").select(
        col("_metadata.file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Number each file's lines from 1 and return ``(file_name, line_no, line)``.

    The input must still be in read order. Large files are read in parallel blocks, so lines are numbered
    within each block and offset by the line count of the file's preceding blocks. This avoids processing a
    whole file in a single task.
    """
    cumulative_window = Window.partitionBy("file_name").orderBy("block")
    lines_before = F.sum("count").over(cumulative_window) - col("count")
    line_offsets = (
        lines.groupBy("file_name", "block")
        .count()
        .withColumn("lines_before", lines_before)
    )
    block_line_no = row_number().over(
        Window.partitionBy("file_name", "block").orderBy("read_order")
    )
    numbered = lines.withColumn("read_order", monotonically_increasing_id()).withColumn(
        "nth", block_line_no
    )
    line_no = (col("lines_before") + col("nth")).cast("int")
    return numbered.join(line_offsets, ["file_name", "block"]).select(
        "file_name", line_no.alias("line_no"), "line"
    )


def read_export(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read export lines from the ``<table>_csv`` input, falling back to text files in the directory of that name."""
    lines = find_input(spark, source_dir, f"{table}_csv")
    return (
        number_lines(read_text_blocks(spark.read, f"{source_dir}/{table}_csv"))
        if lines is None
        else lines
    )


def _fields(line_column: str) -> Column:
    text = regexp_replace(line_column, r"\r\z", "")
    quote_aware_split = regexp_extract_all(
        concat(text, lit(",")), lit(f"({_QUOTED_PATTERN}|[^,]*+),")
    )
    return when(col(line_column).contains('"'), quote_aware_split).otherwise(
        split(text, ",")
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & matches(field, _QUOTED_PATTERN), unquoted).when(
        field != _NULL_MARKER, field
    )


def _cast_field(field: StructField) -> Column:
    """Cast a string field to its declared type, returning null if it fails validation."""
    text = col(field.name)
    data_type = field.dataType
    if data_type == schemas.TIMESTAMP:
        return when(
            matches(text, _TIMESTAMP_PATTERN),
            concat(text, lit(EXPORT_UTC_OFFSET)).try_cast(data_type),
        )
    if isinstance(data_type, DecimalType):
        decimal_pattern = rf"[0-9]{{1,{data_type.precision - data_type.scale}}}(?:\.[0-9]{{1,{data_type.scale}}})?"
        return when(matches(text, decimal_pattern), text.try_cast(data_type))
    if data_type != schemas.STRING:
        return when(
            matches(
                text, _ID_PATTERN if data_type == schemas.LONG else _QUANTITY_PATTERN
            ),
            text.try_cast(data_type),
        )
    if field.name == "gender":
        return spelled_gender(text)
    if field.name not in schemas.MAX_LENGTH:
        return text
    is_valid_length = length(text) <= schemas.MAX_LENGTH[field.name]
    return when(
        is_valid_length & is_email(text) if field.name == "email" else is_valid_length,
        text,
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the typed columns of ``schema`` and an ``outcome`` (header, invalid or valid) to every line.

    Parsed values are only meaningful for valid lines. Also supports streaming DataFrames.
    """
    split_df = lines.withColumn("_fields", _fields("line"))
    raw_values = {
        name: _unquote_field(get("_fields", position))
        for position, name in enumerate(schema.names)
    }
    null_flags = {
        f"_no_{name}": isnull(name) for name in schema.names if name in NULLABLE_FIELDS
    }
    typed_values = {field.name: _cast_field(field) for field in schema}
    typed_df = with_columns_no_pushdown(
        split_df.withColumns(raw_values),
        {**typed_values, **null_flags, "_size": size("_fields")},
    )

    rules = [col("_size") == len(schema)]
    for name in schema.names:
        rules.append(
            isnotnull(name) | col(f"_no_{name}")
            if name in NULLABLE_FIELDS
            else isnotnull(name)
        )
    if "modified_at" in schema.names:
        rules.append(~modified_before_created())
    outcome = (
        when(col("line_no") == 1, HEADER).when(all_of(rules), VALID).otherwise(INVALID)
    )
    return typed_df.select(*lines.columns, *schema.names, outcome.alias("outcome"))
