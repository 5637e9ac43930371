"""Exact quantiles of integer columns, without sorting the table or collecting its values.

Spark's exact ``percentile`` collects every distinct value in one task. This module instead builds a
histogram with cells of logarithmic width to locate the cell containing each target rank. Further
aggregations split only those cells until each holds a single value. Amounts below about 80,000.00 take
two passes, and any long takes at most five. A pass yields under 45,000 cells per series or split cell,
regardless of table size or skew, and at most two cells per quantile are collected to the driver.
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    floor,
    lit,
    log1p,
    posexplode,
    signum,
)

from tillhouse.functions.conditions import any_of
from tillhouse.operators.frames import create_local_df

K = TypeVar("K", bound=Hashable)

_CELLS_PER_LOG_UNIT = 512
_SPLIT_BITS = 14


class _Cell(NamedTuple):
    """A histogram cell covering the values ``[low, high]`` and the ranks ``[start, end)`` out of ``n``."""

    series: int
    low: int
    high: int
    start: int
    end: int
    n: int


def logarithmic_cell(column: str) -> Column:
    """Return the index of the 0.2%-wide logarithmic cell containing an integer. The mapping is non-decreasing."""
    magnitude = log1p(F.abs(col(column).cast("double")))
    return floor(signum(column) * magnitude * _CELLS_PER_LOG_UNIT)


def _logarithmic_cells(values_df: DataFrame) -> DataFrame:
    cells_df = values_df.groupBy("series", logarithmic_cell("value")).agg(
        *_cell_aggregates()
    )
    return cells_df.withColumns(
        {"offset": lit(0), "n": F.sum("size").over(Window.partitionBy("series"))}
    )


def _split_cells(values_df: DataFrame, unresolved_cells: Sequence[_Cell]) -> DataFrame:
    def compute_shift(cell: _Cell) -> int:
        return max((cell.high - cell.low).bit_length() - _SPLIT_BITS, 0)

    splits = [
        (cell.series, cell.low, cell.high, cell.start, cell.n, compute_shift(cell))
        for cell in unresolved_cells
    ]
    schema = "series int, lowest long, highest long, offset long, n long, shift int"
    splits_df = broadcast(create_local_df(values_df.sparkSession, splits, schema))
    in_range_df = values_df.join(splits_df, "series").filter(
        "value BETWEEN lowest AND highest"
    )
    return in_range_df.groupBy(
        "series", "offset", "n", expr("shiftright(value, shift)")
    ).agg(*_cell_aggregates())


def _cell_aggregates() -> list[Column]:
    return [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("weight").alias("size"),
    ]


def _find_quantile_cells(
    cells_df: DataFrame, probabilities: Sequence[Fraction]
) -> list[_Cell]:
    """Collect the cells containing either of the two values that each quantile is interpolated between."""
    end = col("offset") + F.sum("size").over(
        Window.partitionBy("series", "offset").orderBy("low")
    )
    ranked_df = cells_df.withColumn("end", end).withColumn(
        "start", col("end") - col("size")
    )
    previous_rank = col("start") - 1
    next_rank = col("end")
    max_rank = col("n") - 1

    def brackets_quantile(p: Fraction) -> Column:
        position = max_rank * p.numerator
        return (previous_rank * p.denominator < position) & (
            position < next_rank * p.denominator
        )

    return [
        _Cell(*row)
        for row in ranked_df.filter(any_of(map(brackets_quantile, probabilities)))
        .select(*_Cell._fields)
        .collect()
    ]


def _interpolate(cells: Sequence[_Cell], p: Fraction) -> Fraction:
    def value_at(rank: int) -> int:
        return next(cell.low for cell in cells if cell.start <= rank < cell.end)

    position = p * (cells[0].n - 1)
    lower = value_at(math.floor(position))
    upper = value_at(math.ceil(position))
    return lower + position % 1 * (upper - lower)


def exact_quantiles(
    df: DataFrame,
    series: Mapping[K, Column],
    probabilities: Sequence[Fraction],
    weight: str | None = None,
) -> dict[K, list[Fraction]]:
    """Return the quantiles of each integer expression in ``series``, or an empty list if it has only nulls.

    The quantile ``p`` is interpolated linearly at position ``p * (n - 1)`` of the sorted values.
    ``weight`` optionally names a column of frequency weights. ``df`` is scanned once per pass, so it
    should be materialised or checkpointed.
    """
    value_array = array(*[column.cast("long") for column in series.values()])
    row_weight = col(weight) if weight else lit(1)
    values_df = df.select(
        posexplode(value_array).alias("series", "value"), row_weight.alias("weight")
    ).dropna()
    cells = _find_quantile_cells(_logarithmic_cells(values_df), probabilities)
    while unresolved_cells := [cell for cell in cells if cell.low < cell.high]:
        cells = [
            cell for cell in cells if cell not in unresolved_cells
        ] + _find_quantile_cells(
            _split_cells(values_df, unresolved_cells), probabilities
        )
    cells_by_series = {
        name: [cell for cell in cells if cell.series == index]
        for index, name in enumerate(series)
    }
    return {
        name: [_interpolate(series_cells, p) for p in probabilities if series_cells]
        for name, series_cells in cells_by_series.items()
    }


def exceeds_quantile(value: Column, quantile: Fraction) -> Column:
    """Return whether an integer is strictly greater than a quantile, without rounding error."""
    return value > math.floor(quantile)


def quantile_bin(value: Column, edges: Sequence[Fraction]) -> Column:
    """Return the zero-based index of the right-closed bin containing an integer. Duplicate edges are ignored.

    Unlike ``ntile``, equal values always share a bin, so many ties result in fewer bins.
    """
    return sum(
        (exceeds_quantile(value, edge).cast("int") for edge in sorted(set(edges))[1:]),
        lit(0),
    )
