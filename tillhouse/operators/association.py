"""Pairwise association between columns, treating every distinct value as a category.

For two columns, the sum of ``n(a, b)^2 / (n(a) n(b))`` over their value pairs equals the distinct count of ``b`` minus
the sum of the *shortfalls* ``n(a, b) (1 - n(a, b) / n(a)) / n(b)``. The shortfall is zero for a value ``a`` that always
occurs with the same ``b``.

High-cardinality columns such as ids and names produce nearly one value pair per row and column pair, so the pairs are
counted without shuffling them individually:

1. The few frequent values of each column are counted and broadcast. Pairs of frequent values are pre-aggregated before
   the shuffle.
2. Every other pair contains a rare value. Each row is sent once, in compressed blocks, to the bucket of each of its
   rare values, where that value is counted against all other columns. Excluding hot values keeps the buckets balanced.
3. Shortfalls for pairs of rare values still need ``n(b)``, so they are shuffled to the bucket of ``b`` to be finalised.
"""

import math
import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructField

from tillhouse.operators.frames import create_local_df, union_all

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of values (rows times columns) that a task processes at once.
BUCKET_VALUES = 5_000_000

# Minimum share of rows for a value to count as frequent. It is lowered when one value could overflow a bucket.
FREQUENT_SHARE, LEAST_FREQUENT_SHARE = 1e-3, 1e-4

_COUNTS_SCHEMA = "a long, rank long, n long"
_CELLS_SCHEMA = "a long, b long, cell long, n_a long, n_b long, n long"
_BLOCKS_SCHEMA = "a long, bucket long, ranks binary, codes binary"
_PARTIALS_SCHEMA = (
    "a long, b long, bucket long, amount double, codes binary, figures binary"
)
_AMOUNTS_SCHEMA = "a long, b long, amount double"

# One Series per column with the row count of each frequent value, indexed by its code.
_FrequentValues = list[pd.Series]


def _encode_as_long(field: StructField) -> Column:
    """Encode a column as longs by hashing it. Integers are kept as is because they compress better than hashes."""
    hashed = xxhash64(lit(0), field.name)
    return (
        coalesce(col(field.name).cast("long"), hashed)
        if isinstance(field.dataType, IntegralType)
        else hashed
    )


def _arrow_schema(schema: str) -> pa.Schema:
    types = {"long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    return pa.schema(
        [
            (name, types[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )


def _to_record_batch(columns: Iterable, schema: str) -> pa.RecordBatch:
    return pa.record_batch(list(columns), schema=_arrow_schema(schema))


def _map_in_arrow_spooled(
    encoded_df: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run ``mapInArrow``, spooling each task's output to a temporary file until all its input is read.

    A Python worker that writes a lot of output while its input is backed up can block on its socket.
    """

    def run_spooled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.TemporaryFile() as spool_file:
            with pa.ipc.new_stream(spool_file, _arrow_schema(schema)) as writer:
                for batch in func(batches):
                    writer.write_batch(batch)
            spool_file.seek(0)
            yield from pa.ipc.open_stream(spool_file)

    return encoded_df.mapInArrow(run_spooled, schema)


def _pack(array: np.ndarray) -> bytes:
    return array.nbytes.to_bytes(8) + pa.compress(array.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd"), dtype
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a partition's codes as ``(columns, rows)`` arrays of about ``BUCKET_VALUES`` elements."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        size += buffer[-1].size
        if size >= BUCKET_VALUES:
            chunk, buffer, size = np.hstack(buffer), [], 0
            yield chunk
    if size:
        yield np.hstack(buffer)


def _ranks(chunk: np.ndarray, known_codes: Iterable[np.ndarray]) -> np.ndarray:
    """Return the index of each code among its column's known codes, or -1 if it isn't found."""
    return np.stack(
        [
            pd.Index(codes).get_indexer(row).astype(np.int16)
            for codes, row in zip(known_codes, chunk, strict=True)
        ]
    )


def _group_by_bucket(
    codes: np.ndarray, n_buckets: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition codes into ``(bucket, indices)`` pairs, keeping equal codes adjacent."""
    buckets = pd.util.hash_array(codes) % n_buckets
    order = np.lexsort((codes, buckets))
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    return zip(bucket_ids.tolist(), np.split(order, starts)[1:], strict=True)


def _count_value_pairs(
    left_idx: np.ndarray, right_idx: np.ndarray, n_right: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pairs from two index arrays, with the count of each pair."""
    cells, n = np.unique(
        left_idx.astype(np.int64) * n_right + right_idx, return_counts=True
    )
    return *np.divmod(cells, n_right), n


def _shortfall(n, n_a, n_b):
    return (n_a - n) / n_a * n / n_b


def _frequent_values(encoded_df: DataFrame, size: int, share: float) -> _FrequentValues:
    """Count each column's values that occur in at least ``share`` of the rows, or all if there are at most ``1 / share``.

    A frequent-items sketch with no false negatives finds the candidates, which are then counted exactly.
    """
    candidates = [
        np.array(codes, np.int64)
        for codes in encoded_df.freqItems(encoded_df.columns, share).first()
    ]

    def count_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            for a, ranks in enumerate(_ranks(chunk, candidates)):
                matched_ranks, n = np.unique(ranks[ranks >= 0], return_counts=True)
                yield _to_record_batch(
                    [np.full(len(n), a), matched_ranks, n], _COUNTS_SCHEMA
                )

    counts = [np.zeros_like(codes) for codes in candidates]
    for a, rank, n in (
        _map_in_arrow_spooled(encoded_df, count_candidates, _COUNTS_SCHEMA)
        .groupBy("a", "rank")
        .sum("n")
        .collect()
    ):
        counts[a][rank] = n
    frequent_masks = [(n >= share * size) | (n.sum() == size) for n in counts]
    return [
        pd.Series(n[mask], codes[mask])
        for codes, n, mask in zip(candidates, counts, frequent_masks, strict=True)
    ]


def _count_frequent_pairs(
    batches: Iterable[pa.RecordBatch], frequent: _FrequentValues
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial counts for pairs in which both values are frequent."""
    for chunk in _iter_chunks(batches):
        ranks = _ranks(chunk, [counts.index for counts in frequent])
        for a, b in combinations(range(len(frequent)), 2):
            both_frequent = (ranks[a] >= 0) & (ranks[b] >= 0)
            n_a = frequent[a].to_numpy()
            n_b = frequent[b].to_numpy()
            if both_frequent.any():
                a_idx, b_idx, n = _count_value_pairs(
                    ranks[a][both_frequent], ranks[b][both_frequent], len(n_b)
                )
                cell = a_idx * len(n_b) + b_idx
                yield _to_record_batch(
                    [
                        np.full(len(n), a),
                        np.full(len(n), b),
                        cell,
                        n_a[a_idx],
                        n_b[b_idx],
                        n,
                    ],
                    _CELLS_SCHEMA,
                )


def _build_rare_value_blocks(
    batches: Iterable[pa.RecordBatch], frequent: _FrequentValues, n_buckets: list[int]
) -> Iterator[pa.RecordBatch]:
    """For each column ``a``, yield compressed blocks of the rows with a rare value in it, grouped by bucket.

    A block holds the ranks of all columns and the rare codes from column ``a`` onwards.
    """
    for chunk in _iter_chunks(batches):
        ranks = _ranks(chunk, [counts.index for counts in frequent])
        for a in range(len(frequent)):
            rare_rows = np.flatnonzero(ranks[a] < 0)
            blocks = []
            for bucket, indices in _group_by_bucket(chunk[a][rare_rows], n_buckets[a]):
                block_ranks = ranks.take(rare_rows[indices], axis=1)
                codes = chunk[a:].take(rare_rows[indices], axis=1)
                blocks.append(
                    (a, bucket, _pack(block_ranks), _pack(codes[block_ranks[a:] < 0]))
                )
            if blocks:
                yield _to_record_batch(zip(*blocks, strict=True), _BLOCKS_SCHEMA)


def _decode_block(block: dict, n_columns: int) -> tuple[np.ndarray, np.ndarray]:
    ranks = _unpack(block["ranks"], np.int16).reshape(n_columns, -1)
    codes = np.zeros(ranks.shape, np.int64)
    codes[block["a"] :][ranks[block["a"] :] < 0] = _unpack(block["codes"], np.int64)
    return ranks, codes


def _count_bucket(
    blocks: pa.Table, frequent: _FrequentValues, n_buckets: list[int]
) -> pa.Table:
    """Count a bucket's rare values against all frequent values and against the rare values of later columns.

    In each partial result, ``amount`` is the fully computed shortfall and ``figures`` holds the numerators still to be
    divided by the counts of ``codes``. For ``a == b``, they hold the bucket's distinct count and value counts instead.
    """
    a = blocks["a"][0].as_py()
    bucket = blocks["bucket"][0].as_py()
    decoded_blocks = (
        _decode_block(block, len(frequent)) for block in blocks.to_pylist()
    )
    ranks, codes = map(np.hstack, zip(*decoded_blocks, strict=True))
    a_codes, a_inverse, n_a = np.unique(
        codes[a], return_inverse=True, return_counts=True
    )
    partials = [
        (a, a, bucket, len(a_codes), _pack(a_codes), _pack(n_a.astype(np.float64)))
    ]
    for b in range(len(frequent)):
        is_rare = ranks[b] < 0
        n_b = frequent[b].to_numpy()
        a_idx, b_idx, n = _count_value_pairs(
            a_inverse[~is_rare], ranks[b][~is_rare], len(n_b)
        )
        marginals = (n_a[a_idx], n_b[b_idx]) if a < b else (n_b[b_idx], n_a[a_idx])
        partials.append(
            (min(a, b), max(a, b), bucket, _shortfall(n, *marginals).sum(), None, None)
        )
        if a < b:
            b_codes, b_inverse = np.unique(codes[b][is_rare], return_inverse=True)
            a_idx, b_idx, n = _count_value_pairs(
                a_inverse[is_rare], b_inverse, len(b_codes)
            )
            numerators = np.bincount(b_idx, _shortfall(n, n_a[a_idx], 1))
            b_codes = b_codes[numerators > 0]
            numerators = numerators[numerators > 0]
            for target_bucket, indices in _group_by_bucket(b_codes, n_buckets[b]):
                partials.append(
                    (
                        a,
                        b,
                        target_bucket,
                        0,
                        _pack(b_codes[indices]),
                        _pack(numerators[indices]),
                    )
                )
    return pa.table(_to_record_batch(zip(*partials, strict=True), _PARTIALS_SCHEMA))


def _finalize_bucket(table: pa.Table) -> pa.Table:
    """Compute the final ``amount`` of each partial result in a bucket of column ``b``."""
    partials = table.to_pylist()
    partials_counts_first = sorted(
        (partial for partial in partials if partial["codes"]),
        key=lambda partial: -partial["a"],
    )
    for partial in partials_counts_first:
        codes = _unpack(partial["codes"], np.int64)
        values = _unpack(partial["figures"], np.float64)
        if partial["a"] == partial["b"]:
            b_codes, n_b = codes, values
        else:
            partial["amount"] = (values / n_b[np.searchsorted(b_codes, codes)]).sum()
    return pa.table(
        _to_record_batch(
            [[partial[name] for partial in partials] for name in ("a", "b", "amount")],
            _AMOUNTS_SCHEMA,
        )
    )


def _compute_pair_statistics(encoded_df: DataFrame) -> DataFrame:
    """Compute the sum of shortfalls for column indices ``a < b``, and the distinct count for ``a == b``."""
    spark = encoded_df.sparkSession
    n_rows = encoded_df.count()
    column_indices = range(len(encoded_df.columns))
    rows_per_bucket = BUCKET_VALUES / len(column_indices)
    share = max(
        min(FREQUENT_SHARE, rows_per_bucket / max(n_rows, 1)), LEAST_FREQUENT_SHARE
    )
    frequent = _frequent_values(encoded_df, n_rows, share)
    bucket_loads = [
        (n_rows - int(counts.sum())) / rows_per_bucket for counts in frequent
    ]
    n_buckets = [max(math.ceil(load), 1) for load in bucket_loads]
    n_partitions = max(
        math.ceil(sum(bucket_loads)), spark.sparkContext.defaultParallelism
    )
    frequent_bc = spark.sparkContext.broadcast(frequent)

    cells_df = _map_in_arrow_spooled(
        encoded_df,
        lambda batches: _count_frequent_pairs(batches, frequent_bc.value),
        _CELLS_SCHEMA,
    )
    shortfall = _shortfall(F.sum("n"), col("n_a"), col("n_b")).alias("amount")
    frequent_amounts_df = (
        cells_df.groupBy("a", "b", "cell", "n_a", "n_b")
        .agg(shortfall)
        .select("a", "b", "amount")
    )

    blocks_df = _map_in_arrow_spooled(
        encoded_df,
        lambda batches: _build_rare_value_blocks(batches, frequent_bc.value, n_buckets),
        _BLOCKS_SCHEMA,
    )
    grouped_blocks = blocks_df.repartition(n_partitions, "a", "bucket").groupBy(
        "a", "bucket"
    )
    partials_df = grouped_blocks.applyInArrow(
        lambda table: _count_bucket(table, frequent_bc.value, n_buckets),
        _PARTIALS_SCHEMA,
    )
    rare_amounts_df = (
        partials_df.repartition(n_partitions, "b", "bucket")
        .groupBy("b", "bucket")
        .applyInArrow(_finalize_bucket, _AMOUNTS_SCHEMA)
    )

    initial_amounts = [
        (a, b, float(len(frequent[a]) if a == b else 0))
        for a in column_indices
        for b in column_indices[a:]
    ]
    amounts_df = union_all(
        [
            create_local_df(spark, initial_amounts, _AMOUNTS_SCHEMA),
            frequent_amounts_df,
            rare_amounts_df,
        ]
    )
    return amounts_df.groupBy("a", "b").agg(F.sum("amount").alias("amount"))


def cramers_v(df: DataFrame) -> DataFrame:
    """Return ``(column_a, column_b, cramers_v)`` for all column pairs, at any cardinality. Null counts as a category.

    Cramer's V ranges from 0 for independent columns to 1 when one determines the other, and is null if either is
    constant. Non-integer values are compared as 64-bit hashes. ``df`` is scanned several times, so it should be
    materialised or checkpointed. For best performance, put the highest-cardinality columns first.
    """
    amounts_df = _compute_pair_statistics(
        df.select(
            *[
                _encode_as_long(field).alias(f"code_{index}")
                for index, field in enumerate(df.schema)
            ]
        )
    )
    cardinality = F.max(when(col("a") == col("b"), col("amount")))
    pairs_df = amounts_df.withColumns(
        {f"{side}_values": cardinality.over(Window.partitionBy(side)) for side in "ab"}
    )
    min_cardinality = least("a_values", "b_values")
    total = col("b_values") - col("amount")
    v_squared = try_divide(
        least(greatest(total, lit(1.0)), min_cardinality) - 1, min_cardinality - 1
    )
    name_columns = [
        lit(df.columns)[col(side).cast("int")].alias(f"column_{side}") for side in "ab"
    ]
    return pairs_df.where("a < b AND a_values > 0").select(
        *name_columns, sqrt(v_squared).alias("cramers_v")
    )
