"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration roughly
halves the longest path and never adds edges. No step collects a node's neighbours: they are aggregated
to their minimum, which is joined back. Between iterations, each task also compresses the paths within
its own partition, which needs no shuffle and saves most of the iterations.
"""

import sys
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tillhouse.operators.joins import skew_join
from tillhouse.sources.storage import checkpointed, scratch_folder, materialize

# Pickle this module by value so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A million edges at Spark's default Arrow batch size.
_BATCHES_PER_CHUNK = 100


def collapse_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress paths within each chunk of edges, linking every node directly to its smallest reachable node."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.concatenate([edges["high"], edges["low"]]), return_inverse=True
        )
        src, dst = np.split(endpoints, 2)
        parent = np.arange(len(nodes))
        while (parent[src] != parent[dst]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[src], parent[dst]),
                np.minimum(parent[src], parent[dst]),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        is_non_root = nodes != nodes[parent]
        yield pa.record_batch(
            {"high": nodes[is_non_root], "low": nodes[parent][is_non_root]}
        )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it has a smaller one."""
    joined_df = skew_join(edges_df, "low", _min_neighbours(edges_df), "high", "left")
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Relink each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = skew_join(edges_df, "high", _min_neighbours(edges_df), "high")
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(high.alias("high"), col("lowest").alias("low"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    pointers_df = (
        edges_df.select("high", "low")
        .union(edges_df.select("low", "low"))
        .toDF("node", "target")
    )
    return (
        pointers_df.groupBy("node")
        .agg((F.min("target") < F.max("target")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, component)`` for every linked id except each component's smallest, which is the component id."""
    edges_df = df.filter(col(src_col) != col(dst_col))
    edges_df = edges_df.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    with scratch_folder(df.sparkSession) as scratch_dir:
        for iteration in count():
            # Unlike checkpointing, writing a table also resets the size estimates that joins inflate.
            edges_df = materialize(
                edges_df.distinct().mapInArrow(collapse_edges, edges_df.schema),
                f"{scratch_dir}/sweep-{iteration}",
            )
            if _is_star_forest(edges_df):
                return checkpointed(edges_df.distinct().toDF("node", "component"))
            edges_df = _small_star(_large_star(edges_df))
