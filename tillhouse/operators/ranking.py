"""Global row numbering, ranking, top-N selection and random sampling."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    xxhash64,
)

from tillhouse.operators.quantiles import logarithmic_cell
from tillhouse.sources.storage import checkpointed

# monotonically_increasing_id stores the position within the partition in its lower 33 bits.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> tuple[DataFrame, int]:
    """Add consecutive 1-based row numbers sorted by ``order_by``; return the result and its row count.

    An unpartitioned window would move all rows to one task. Instead, the data is range-partitioned and
    sorted, and each partition is offset by the sizes of the preceding ones; only the sizes are collected.
    Checkpointing fixes the partitioning, so row numbers stay stable if an executor is lost.
    """
    sorted_df = checkpointed(
        df.orderBy(*order_by).withColumn("_slot", monotonically_increasing_id())
    )
    partition_id = shiftright("_slot", _POSITION_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    offset = from_json(lit(str(offsets)), "array<bigint>")[partition_id]
    position = col("_slot").bitwiseAND((1 << _POSITION_BITS) - 1)
    return (
        sorted_df.withColumn(output_column, offset + position + 1).drop("_slot"),
        offsets[-1],
    )


def centred_ranks(counts: DataFrame) -> DataFrame:
    """Compute ``(series, value, rank)`` from the ``n_rows`` count per ``series`` and integer ``value``.

    Ties get their average rank, and ranks are centred on 0. Running totals are computed across narrow
    buckets and then within each bucket, so no window partition holds all values of a series.
    """
    counts = counts.withColumn("cell", logarithmic_cell("value"))

    def count_preceding_rows(order_by: str, *partition_by: str) -> Column:
        return F.sum("n_rows").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - col("n_rows")

    half_total = F.sum("n_rows").over(Window.partitionBy("series")) / 2
    buckets = counts.groupBy("series", "cell").agg(F.sum("n_rows").alias("n_rows"))
    offsets = buckets.select(
        "series",
        "cell",
        (count_preceding_rows("cell", "series") - half_total).alias("start"),
    )
    rank = (
        col("start")
        + count_preceding_rows("value", "series", "cell")
        + col("n_rows") / 2
    )
    return counts.join(offsets, ["series", "cell"]).select(
        "series", "value", rank.alias("rank")
    )


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, with a 1-based ``position`` as the first column.

    Each task keeps only its local top ``n`` rows, and the window runs only on the final result.
    """
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, group_column: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``position`` column.

    Spark applies the ``row_number`` limit in each task before the shuffle, so whole groups aren't shuffled.
    """
    position = row_number().over(Window.partitionBy(group_column).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def uniform_sample(
    df: DataFrame, key_columns: Sequence[str], n: int, seed: int
) -> DataFrame:
    """Sample up to ``n`` rows by taking the smallest seeded hashes of the unique key in ``key_columns``.

    The sample is independent of row order and partitioning. Hashes well above the expected cutoff are
    filtered out during the scan, so the final task gets about ``n`` rows in total instead of ``n`` per task.
    The cutoff includes a safety margin of ten standard deviations.
    """
    key_hash = xxhash64(lit(seed), *key_columns)
    fraction = (n + 10 * math.sqrt(n) + 100) / max(df.count(), 1)
    candidates = (
        df if fraction >= 1 else df.filter(key_hash < int(fraction * 2**64) - 2**63)
    )
    return candidates.orderBy(key_hash, *key_columns).limit(n)
