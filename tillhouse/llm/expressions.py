"""Helpers for building column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, get, size, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def split_runs(
    elements: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into subarrays wherever ``is_boundary(previous, current)`` is true."""

    def split_array(array: Column) -> Column:
        markers = transform(
            array,
            lambda element, i: when(
                (i == 0) | is_boundary(get(array, i - 1), element), i
            ),
        )

        def slice_run(starts: Column, start: Column, run_idx: Column) -> Column:
            return F.slice(
                array,
                start + 1,
                coalesce(get(starts, run_idx + 1), size(array)) - start,
            )

        return let(
            array_compact(markers),
            lambda starts: transform(
                starts, lambda start, i: slice_run(starts, start, i)
            ),
        )

    return let(elements, split_array)
