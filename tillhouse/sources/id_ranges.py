"""Tables range-partitioned by an integer id, so that a batch reads and rewrites only the affected partitions.

Ids increase over time, so a day's changes fall into the last few ranges and all other files are left untouched.
A range holds the ids that differ only in their low-order bits, and its rows are sorted by id.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    lit,
    shiftright,
)

from tillhouse.operators.joins import KeyFilter
from tillhouse.sources.tables import PARTS, WHOLE, Table

# Four million dense ids give a partition of a few hundred megabytes.
RANGE_BITS = 22

# Use wider ranges for sparse ids to avoid one partition per id.
_WIDENING_BITS = 7
_FEW_RANGES, _LEAST_ROWS_PER_RANGE = 256, 1 << 16

_RANGE_FOLDER_PATTERN = re.compile(r"/ids(?P<bits>\d+)=(?P<number>-?\d+)$")


def _range_partition_column(key: str, bits: int) -> Column:
    return shiftright(coalesce(col(key).cast("long"), lit(0)), bits).alias(f"ids{bits}")


def _is_range_count_acceptable(n_ranges: int, n_rows: int) -> bool:
    return n_ranges <= max(_FEW_RANGES, n_rows // _LEAST_ROWS_PER_RANGE)


def _choose_range_bits(keys_df: DataFrame, key: str) -> int:
    candidates = [*range(RANGE_BITS, 63, _WIDENING_BITS), 63]
    count_exprs = [
        approx_count_distinct(_range_partition_column(key, bits), rsd=0.2)
        for bits in candidates
    ]
    n_rows, *counts = keys_df.agg(count("*"), *count_exprs).first()
    return next(
        bits
        for bits, n_ranges in zip(candidates, counts, strict=True)
        if _is_range_count_acceptable(n_ranges, n_rows)
    )


def _publish_ranges(
    table: Table, df: DataFrame, key: str, bits: int, label: str
) -> None:
    range_df = df.select("*", _range_partition_column(key, bits))
    range_col = range_df.columns[-1]
    table.stage(
        range_df.hint("rebalance", range_col).sortWithinPartitions(range_col, key),
        label,
        range_col,
    ).publish()


def _parse_range_folders(
    table: Table, folders: Sequence[str]
) -> tuple[int | None, dict[int, str]]:
    """Return the range width in bits and each range's folder, or ``(None, {})`` unless all folders are ranges."""
    partitions = table.partitions_of(folders[0]).values() if len(folders) == 1 else ()
    matches = list(map(_RANGE_FOLDER_PATTERN.search, partitions or folders))
    if not matches or not all(matches):
        return None, {}
    return int(matches[0]["bits"]), {
        int(match["number"]): match.string for match in matches
    }


def write_range_partitioned(
    table: Table, df: DataFrame, key: str, keys_df: DataFrame
) -> None:
    """Overwrite the table with ``df``, range-partitioned by ``key``.

    ``keys_df`` sizes the ranges. It can be any cheap DataFrame whose ``key`` column includes all ids in ``df``.
    """
    _publish_ranges(table, df, key, _choose_range_bits(keys_df, key), WHOLE)


def read_matching_ranges(
    table: Table, folders: Sequence[str], key: str, key_filter: KeyFilter
) -> DataFrame:
    """Read the rows whose ``key`` may match ``key_filter``, pruning other ranges before their files are listed."""
    bits, ranges = _parse_range_folders(table, folders)
    if ranges:
        folders = [
            folder
            for index, folder in ranges.items()
            if key_filter.overlaps(index << bits, index + 1 << bits)
        ]
    return (
        key_filter.narrow(table.read_folders(folders), key)
        if folders
        else table.read_folders([])
    )


def rewrite_ranges(
    table: Table,
    folders: Sequence[str],
    key: str,
    changes: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the table by applying ``transform`` to the rows in ``folders``.

    ``transform`` may only modify or insert ids present in ``changes``. A single marker publishes all rewritten
    ranges atomically. If nothing changes, nothing is written. The table is fully repartitioned if it isn't
    range-partitioned yet, or if its ranges are far too narrow for the new ids.
    """
    bits, ranges = _parse_range_folders(table, folders)
    range_limit = 2 * len(ranges) + _FEW_RANGES
    affected = [
        row[0]
        for row in changes.select(_range_partition_column(key, bits or RANGE_BITS))
        .distinct()
        .head(range_limit)
    ]
    if not affected and set(folders) == set(table.live_folders()) and folders:
        return
    if ranges and len(affected) < range_limit:
        # Rewrite at least one range: empty batches need compacting too, and a write with no ranges looks abandoned.
        existing_df = table.read_folders(
            [ranges[index] for index in affected or [max(ranges)] if index in ranges]
        )
        _publish_ranges(table, transform(existing_df), key, bits, PARTS)
    else:
        existing_df = table.read_folders(folders)
        write_range_partitioned(
            table,
            transform(existing_df),
            key,
            existing_df.select(key).union(changes.select(key)),
        )
