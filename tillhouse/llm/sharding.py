"""Sharding by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979), using DataFrame functions only.

A shard holds the rows whose key hash starts with its ``prefix`` of ``depth`` bits. A bucket is split on the next
bit only while it exceeds the byte limit, so as the corpus grows only rows in shards that split are reassigned. A
bucket's id is its prefix with a leading 1 bit: the root bucket is 1, and the children of ``n`` are ``2n`` and
``2n + 1``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import read_table
from tillhouse.operators.frames import union_all
from tillhouse.sources.storage import (
    scratch_folder,
    get_shared_root,
    make_unique_path,
    materialize,
)

SHARD_BYTES = 64 << 20

_HASH_BITS = 62

# Extra split levels evaluated per pass over the hashes, beyond the depth that uniformly distributed data would need.
_INITIAL_EXTRA_BITS = 3
_REFINEMENT_BITS = 8


def _shift_bits(value: Column, direction: str, bits: Column | int) -> Column:
    return call_function(f"shift{direction}", value.cast("long"), lit(bits))


def _hash_address(key_col: str, text_col: str) -> Column:
    """Return a row's bucket id at the maximum depth. Rows with a null key are hashed by their text."""
    row_hash = when(col(key_col).isNull(), xxhash64(text_col)).otherwise(
        xxhash64(key_col)
    )
    return shiftrightunsigned(row_hash, 64 - _HASH_BITS).bitwiseOR(1 << _HASH_BITS)


def _bucket(address: Column, depth: Column | int) -> Column:
    return _shift_bits(address, "right", _HASH_BITS - depth)


def _byte_size(text_col: str) -> Column:
    return coalesce(octet_length(text_col), lit(0)).cast("long")


def _bucket_aggregates() -> list[Column]:
    sums = [F.sum(name).alias(name) for name in ("n_rows", "n_bytes")]
    return [*sums, F.min("lowest").alias("lowest"), F.max("highest").alias("highest")]


def _split(
    df: DataFrame, min_depth: int, max_depth: int, shard_bytes: int
) -> DataFrame:
    """Return the leaf buckets from ``min_depth`` to ``max_depth``; ``full`` flags those that need further splitting."""
    deepest_df = df.groupBy(_bucket(col("lowest"), max_depth)).agg(
        *_bucket_aggregates()
    )
    levels_df = deepest_df.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    buckets_df = levels_df.groupBy(
        _bucket(col("lowest"), col("depth")).alias("shard_id"), "depth"
    ).agg(*_bucket_aggregates())
    parent_window = Window.partitionBy(shiftright("shard_id", 1))
    is_parent_splittable = F.min("lowest").over(parent_window) < F.max("highest").over(
        parent_window
    )
    is_reached = (col("depth") == 0) | (
        F.sum("n_bytes").over(parent_window) > shard_bytes
    ) & is_parent_splittable
    needs_split = (col("n_bytes") > shard_bytes) & (col("lowest") < col("highest"))
    flagged_df = buckets_df.withColumns({"reached": is_reached, "full": needs_split})
    return flagged_df.filter(
        col("reached") & (~col("full") | (col("depth") == max_depth))
    )


def build_directory(
    df: DataFrame,
    folder: str,
    shard_bytes: int = SHARD_BYTES,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write and return ``(shard_id, depth, prefix, n_rows, n_bytes, oversized)`` for every non-empty shard.

    A row's size is the UTF-8 byte length of its text, or 0 if null. Rows with the same key cannot be split, so a key
    that exceeds the limit on its own gets a dedicated shard flagged ``oversized``. Empty input produces no shards.
    """
    if shard_bytes < 1:
        raise ValueError("a shard must hold at least one byte")
    with scratch_folder(df.sparkSession) as scratch:
        sizes_df = materialize(
            df.select(_hash_address(key_col, text_col), _byte_size(text_col)).toDF(
                "lowest", "n_bytes"
            ),
            f"{scratch}/sizes",
        )
        sizes_df = sizes_df.withColumns({"highest": col("lowest"), "n_rows": lit(1)})
        total_bytes = sizes_df.agg(F.sum("n_bytes")).first()[0] or 0
        min_depth, max_depth = (
            0,
            (total_bytes // shard_bytes).bit_length() + _INITIAL_EXTRA_BITS,
        )
        pending_df, shard_dfs = sizes_df, []
        while True:
            buckets_df = materialize(
                _split(pending_df, min_depth, max_depth, shard_bytes),
                f"{scratch}/depth-{max_depth}",
            )
            shard_dfs.append(buckets_df.filter(~col("full")))
            overflow_df = buckets_df.filter("full").select("shard_id")
            if overflow_df.isEmpty():
                break
            pending_df = sizes_df.join(
                overflow_df,
                _bucket(col("lowest"), max_depth) == col("shard_id"),
                "left_semi",
            )
            min_depth, max_depth = max_depth + 1, min(
                max_depth + _REFINEMENT_BITS, _HASH_BITS
            )
        prefix = substring(F.bin("shard_id"), 2, _HASH_BITS).alias("prefix")
        oversized = (col("n_bytes") > shard_bytes).alias("oversized")
        return materialize(
            union_all(shard_dfs).select(
                "shard_id", "depth", prefix, "n_rows", "n_bytes", oversized
            ),
            folder,
        )


def assign_shards(
    df: DataFrame,
    directory_df: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the ``shard_id`` column, which is null for a new key that hashes to a previously empty bucket.

    Rows are joined to directory slots on their hash prefix. A shallow shard spans several slots, while the few shards
    deeper than the directory's global depth share a slot, so that a huge document can't inflate the directory.
    """
    global_depth = directory_df.count().bit_length()
    spare_bits = greatest(global_depth - col("depth"), lit(0))
    excess_bits = greatest(col("depth") - global_depth, lit(0))
    slot_prefix = _shift_bits(col("shard_id"), "right", excess_bits)
    slot_range = sequence(
        _shift_bits(slot_prefix, "left", spare_bits),
        _shift_bits(slot_prefix + 1, "left", spare_bits) - 1,
    )
    slots_df = directory_df.select(
        "shard_id", "depth", explode(slot_range).alias("slot")
    )
    hashed_df = df.drop("shard_id").select(
        struct("*").alias("row"), _hash_address(key_col, text_col).alias("address")
    )
    address = col("address")
    join_condition = (_bucket(address, global_depth) == col("slot")) & (
        _bucket(address, col("depth")) == col("shard_id")
    )
    return hashed_df.join(slots_df, join_condition, "left").select("row.*", "shard_id")


def write_shards(
    df: DataFrame,
    folder: str,
    shard_bytes: int = SHARD_BYTES,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Write all rows, including duplicates, to ``<folder>/shards/shard_id=<id>``, with the shard directory alongside.

    Returns both, read back from storage. The folder must be new. A large shard is written by multiple tasks.
    """
    directory_df = build_directory(
        df, f"{folder}/directory", shard_bytes, key_col, text_col
    )
    assigned_df = assign_shards(df, directory_df, key_col, text_col)
    assigned_df.hint("rebalance", "shard_id").write.partitionBy("shard_id").parquet(
        f"{folder}/shards"
    )
    return (
        df.sparkSession.read.schema(assigned_df.schema).parquet(f"{folder}/shards"),
        directory_df,
    )


def hash_shards(
    spark: SparkSession,
    corpus_dir: str,
    folder: str | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write the documents to size-limited shards and return each document's shard assignment."""
    documents_df = read_table(spark, corpus_dir, "documents")
    stored_df, directory_df = write_shards(
        documents_df,
        folder or make_unique_path(get_shared_root(spark), "shards"),
        shard_bytes,
    )
    shards_df = directory_df.withColumnsRenamed(
        {"n_rows": "shard_rows", "n_bytes": "shard_bytes"}
    )
    assignments_df = stored_df.select(
        "doc_id", _byte_size("text").alias("n_bytes"), "shard_id"
    ).join(shards_df, "shard_id")
    return assignments_df.select("doc_id", "n_bytes", *shards_df.columns)
