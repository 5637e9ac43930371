"""Joins that stay balanced when the join key is skewed.

Adaptive query execution (AQE) splits a skewed join partition across tasks, and broadcasts a side that
is small at runtime. However, it only splits when both sides come directly from a shuffle and no downstream
operator relies on the join's partitioning, which no longer holds once a side is deduplicated by the same key.
Joining on a one-to-one transformation of the key meets both conditions anywhere in the query plan.
"""

from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillhouse.operators.quantiles import logarithmic_cell

# Key bitmap size, regardless of the number of keys: at most 2^22 rows of two longs, or 160 MiB as a
# broadcast hash table. It is prime so that ids with a fixed stride spread over the whole bitmap.
BITMAP_BITS = (1 << 28) - 57

# Maximum number of key ranges pushed down to a scan for row group pruning.
MAX_KEY_RANGES = 16


def _is_integral(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, IntegralType)


def _derived_join_key(df: DataFrame, column: str) -> Column:
    return (
        bitwise_not(column) if _is_integral(df, column) else col(column).cast("binary")
    )


def skew_join(
    left_df: DataFrame,
    left_key: str,
    right_df: DataFrame,
    right_key: str,
    how: str = "inner",
) -> DataFrame:
    """Join on an integer or string key so that AQE can split skewed partitions. ``right_key`` is dropped.

    Inner joins can be split on either side, left joins only on the left.
    """
    right_df = right_df.withColumnRenamed(right_key, "_other_key")
    return left_df.join(
        right_df,
        _derived_join_key(left_df, left_key)
        == _derived_join_key(right_df, "_other_key"),
        how,
    ).drop("_other_key")


def semi_join(
    left_df: DataFrame, left_key: str, right_df: DataFrame, right_key: str
) -> DataFrame:
    """Return the rows of ``left_df`` whose key is in ``right_df``, preserving duplicates. Null keys never match."""
    return skew_join(
        left_df, left_key, right_df.select(right_key).distinct(), right_key, "left_semi"
    )


def flag_orphans(
    df: DataFrame, key: str, parent_df: DataFrame, parent_key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true for rows with no matching parent. Parent keys must be unique."""
    parent_keys_df = parent_df.select(parent_key, lit(False).alias(flag_col))
    return skew_join(df, key, parent_keys_df, parent_key, "left").fillna(
        {flag_col: True}
    )


class KeyFilter:
    """Approximate filter that selects rows whose key may be in ``keys_df`` from a large table without shuffling it.

    Integer keys are covered by a few ranges, which file scans use to prune row groups. Within those ranges, keys are
    tested against a fixed-size bitmap that is safe to broadcast. Wider ranges map more adjacent ids to each bit, so a
    day's consecutive ids don't saturate the bitmap at any scale. Rows with the same key always get the same result.
    False positives are possible, so an exact match must follow. ``keys_df`` is read twice and should be cheap to compute.
    """

    def __init__(self, keys_df: DataFrame, lookup_key: str, bits: int = BITMAP_BITS):
        self._keys = keys_df.select(col(lookup_key).alias("_key")).dropna()
        self._bits = bits
        self._integral = _is_integral(keys_df, lookup_key)

    @cached_property
    def spans(self) -> list[tuple[int, int]]:
        """Inclusive ranges that cover all integer keys, split at the largest gaps."""
        cells_df = self._keys.groupBy(logarithmic_cell("_key")).agg(
            F.min("_key"), F.max("_key")
        )
        bounds = sorted(row[1:] for row in cells_df.collect())
        largest_gap_indices = sorted(
            range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
        )[: MAX_KEY_RANGES - 1]
        split_points = sorted({0, *largest_gap_indices, len(bounds)})
        return [
            (bounds[start][0], bounds[end - 1][1])
            for start, end in pairwise(split_points)
        ]

    def overlaps(self, start: int, end: int) -> bool:
        """Return whether any key range overlaps the half-open interval ``[start, end)``."""
        return any(low < end and high >= start for low, high in self.spans)

    def _in_spans(self, key: str) -> Column:
        if not self._integral:
            return lit(True)
        return expr(
            " OR ".join(
                f"`{key}` >= {low}L AND `{key}` <= {high}L" for low, high in self.spans
            )
            or "false"
        )

    def _bit_address(self, key: str) -> tuple[Column, Column]:
        if self._integral:
            shift = (
                sum(high - low for low, high in self.spans) // self._bits
            ).bit_length()
            encoded_key = shiftright(col(key).cast("long"), shift)
        else:
            encoded_key = xxhash64(key)
        position = pmod(encoded_key, self._bits)
        mask = call_function(
            "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
        )
        return shiftright(position, 6), mask

    def _against_bitmap(self, df: DataFrame, key: str, how: str) -> DataFrame:
        word, mask = self._bit_address("_key")
        bitmap_df = self._keys.groupBy(word.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        word, mask = self._bit_address(key)
        is_set = (word == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
        return df.join(broadcast(bitmap_df), is_set & self._in_spans(key), how)

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key may match."""
        return self._against_bitmap(df, key, "left_semi")

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        return self.narrow(df, key), self._against_bitmap(df, key, "left_anti")


def split_by_keys(
    df: DataFrame,
    key: str,
    keys_df: DataFrame,
    lookup_key: str,
    bits: int = BITMAP_BITS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys_df`` and rows whose key is not."""
    return KeyFilter(keys_df, lookup_key, bits).split(df, key)


def prefilter_by_keys(
    df: DataFrame, key: str, keys_df: DataFrame, lookup_key: str
) -> DataFrame:
    """Filter out most rows whose key is not in ``keys_df``, without shuffling ``df``."""
    return KeyFilter(keys_df, lookup_key).narrow(df, key)


def look_up(df: DataFrame, key: str, keys_df: DataFrame, lookup_key: str) -> DataFrame:
    """Run a selective ``semi_join`` on a large table, prefiltering so that most of it is never shuffled."""
    return semi_join(
        prefilter_by_keys(df, key, keys_df, lookup_key), key, keys_df, lookup_key
    )
