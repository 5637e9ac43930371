"""Helpers for comparing Spark results with DuckDB results and with each other, ignoring row order."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(source_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB, registering the Parquet tables it references in ``source_dir`` as views."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            if path.stem in query:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        return [repr(v) for v in row if not isinstance(v, float)], [
            v for v in row if isinstance(v, float)
        ]

    columns = [
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sorted(
        zip(*(column.to_pylist() for column in columns), strict=True),
        key=floats_last_key,
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return "list"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, within floating-point tolerance."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} instead of {_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual_df: DataFrame, source_dir: str, query: str) -> None:
    """Assert that the DataFrame matches the result of a DuckDB query over ``source_dir``."""
    assert_tables_equal(actual_df.toArrow(), run_duckdb_query(source_dir, query))


def collect_as_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries. Timestamps are timezone-aware, so they compare as instants."""
    return df.toArrow().to_pylist()


def bag(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, as a tuple of the given columns (all columns by default)."""
    return Counter(
        tuple(record.values())
        for record in collect_as_dicts(df.select(*columns or df.columns))
    )


def values(df: DataFrame, column: str) -> list:
    """Return a column's values in ascending order, nulls first."""
    return sorted(
        (row[0] for row in bag(df, column).elements()),
        key=lambda value: (value is not None, value),
    )


def collect_as_map(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns as a key-value dictionary, asserting that the keys are unique."""
    pairs = list(bag(df, key_column, value_column).elements())
    assert len(dict(pairs)) == len(pairs), f"{key_column} isn't unique in {pairs}"
    return dict(pairs)
