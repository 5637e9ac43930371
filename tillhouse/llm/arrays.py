"""Utilities for ragged NumPy arrays, Arrow conversion, and Spark UDFs that process batches in bounded chunks.

A ragged array is a flat array with ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays are tens of times larger than the input text, so tasks process batches in chunks of this size.
CHUNK_SIZE = 1 << 20


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(
    starts: np.ndarray | int, counts: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate ranges, where range ``i`` starts at ``starts[i]`` and has ``counts[i]`` values."""
    offsets = counts_to_offsets(counts) * step
    return np.repeat(starts - offsets[:-1], counts) + np.arange(0, offsets[-1], step)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer array. Empty rows sum to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def iter_chunk_slices(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive row slices whose total size, excluding the last row, is below ``chunk_size``."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            find_run_offsets(counts_to_offsets(sizes)[:-1] // chunk_size).tolist()
        )
    )


def iter_text_chunk_slices(
    texts: pa.Array, chunk_size: int = CHUNK_SIZE
) -> Iterator[slice]:
    """Apply ``iter_chunk_slices`` to texts, using their byte lengths as sizes."""
    return iter_chunk_slices(pc.binary_length(texts).to_numpy(), chunk_size)


def get_binary_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer (zero-copy) and offsets of a string or binary array with no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offsets. Inverse of ``get_binary_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_in_chunks(
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    values: Column,
    return_type: str,
    chunk_size: int = CHUNK_SIZE,
) -> Column:
    """Map a non-null string or array column to ``return_type`` with an Arrow UDF.

    Each task calls ``func_factory`` once and applies the resulting function to chunks of about ``chunk_size`` bytes
    or elements. A value is never split across chunks.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # In a reused worker, Arrow's memory pools retain memory freed by earlier stages that Python objects can't use.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        func = func_factory()
        for batch in batches:
            sizes = (
                pc.list_value_length(batch)
                if pa.types.is_nested(batch.type)
                else pc.binary_length(batch)
            )
            for chunk_slice in iter_chunk_slices(sizes.to_numpy(), chunk_size):
                yield func(batch[chunk_slice])

    return arrow_udf(apply, return_type)(values)
