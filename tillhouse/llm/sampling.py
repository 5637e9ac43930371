"""Training samples capped by row count and byte size, so they are safe to collect to the driver."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, xxhash64

from tillhouse.operators.frames import create_local_df

# Texts larger than the byte limit divided by this value are excluded, so that none dominates the sample.
_MAX_SHARE_DIVISOR = 16


def bounded_sample(
    df: DataFrame, text_col: str, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample distinct, untruncated values of ``text_col``, each with the maximum of every other column.

    The texts with the smallest hashes are selected, so the sample is independent of row order and partitioning.
    Sizes are computed first, so only the selected texts are shuffled and collected.
    """
    text_hash = xxhash64(text_col).alias("_ticket")
    size = octet_length(text_col)
    sizes_df = (
        df.filter(size <= max_bytes // _MAX_SHARE_DIVISOR)
        .groupBy(text_hash)
        .agg(F.max(size).alias("size"))
    )
    candidates = sizes_df.orderBy("_ticket").limit(max_rows).toArrow()
    selected_hashes = candidates["_ticket"].filter(
        np.cumsum(candidates["size"].to_numpy(), dtype=np.int64) <= max_bytes
    )
    hashes_df = create_local_df(
        df.sparkSession, zip(selected_hashes.to_pylist()), "_ticket long"
    )
    matched_df = df.select("*", text_hash).join(broadcast(hashes_df), "_ticket")
    sample_df = matched_df.groupBy("_ticket").agg(
        *[F.max(name).alias(name) for name in df.columns]
    )
    return sample_df.orderBy("_ticket").drop("_ticket").toArrow()
