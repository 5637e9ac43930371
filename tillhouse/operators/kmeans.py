"""K-means on a few standardised features, from a given grouping.

MLlib's k-means starts from a random draw that depends on how the rows are partitioned, and may leave
clusters empty. Starting from a grouping needs no seed, gives the same clusters on any cluster, and can
only improve on that grouping. A sweep is one aggregation that returns a row per cluster. Most of the way
is covered beforehand on a coarse grid of the points, so a few sweeps are enough.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
)

MAX_ITERATIONS = 200

# The grid has this many cells per standard deviation, out to three of them: 25 cells along each feature.
_CELLS_PER_UNIT = 4
_MAX_CELL_INDEX = 3 * _CELLS_PER_UNIT

# Centres are rounded so that the order in which floats were added can't decide a tie.
_CENTRE_DIGITS = 12

Centres = list[list[float]]


def _nearest_centre(features: Sequence[str], centres: Centres) -> Column:
    def squared_distance(centre: Sequence[float]) -> Column:
        return sum(
            F.pow(col(name) - value, 2)
            for name, value in zip(features, centre, strict=True)
        )

    distances = array(
        *map(squared_distance, np.round(centres, _CENTRE_DIGITS).tolist())
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _grid_centres(points: DataFrame, features: Sequence[str], start: Column) -> Centres:
    """Where k-means ends if the points of a start group that share a grid cell have to move together."""
    address = [
        least(
            greatest(floor(col(name) * _CELLS_PER_UNIT), lit(-_MAX_CELL_INDEX)),
            lit(_MAX_CELL_INDEX),
        )
        for name in features
    ]
    grid = points.groupBy(start.alias("group"), array(*address).alias("address"))
    cells = sorted(
        grid.agg(
            count("*").alias("size"), array(*map(avg, features)).alias("mean")
        ).collect()
    )
    if not cells:
        return []
    cluster, sizes, means = (
        np.array([cell[name] for cell in cells]) for name in ("group", "size", "mean")
    )
    means = means.round(_CENTRE_DIGITS)
    for _ in range(MAX_ITERATIONS):
        centres = np.array(
            [
                np.average(means, 0, sizes * (cluster == number))
                for number in np.unique(cluster)
            ]
        )
        previous, cluster = cluster, ((means[:, None] - centres) ** 2).sum(
            axis=2
        ).argmin(axis=1)
        if (cluster == previous).all():
            break
    return centres.tolist()


def _replacement_centres(
    points: DataFrame, features: Sequence[str], cluster: Column, wanted: int
) -> Centres:
    """An outermost point from each of the largest clusters that hold more than one distinct point."""
    point = array(*features)
    spans = points.groupBy(cluster.alias("_cluster")).agg(
        F.min(point).alias("first"),
        F.max(point).alias("last"),
        count("*").alias("size"),
    )
    divisible = spans.filter(col("first") != col("last")).orderBy(
        desc("size"), "_cluster"
    )
    return [row.last for row in divisible.take(wanted)]


def kmeans(
    points: DataFrame,
    features: Sequence[str],
    start: Column,
    k: int,
    tolerance: float = 0.01,
) -> Column:
    """An expression that assigns each point to one of ``k`` clusters, refined from ``k`` groups ``start``.

    All clusters have points, unless there are fewer distinct points than clusters. At most the share
    ``tolerance`` of the points is nearer to another cluster's mean than to its own. ``points`` is read
    once per sweep and should be checkpointed.
    """
    centres = _grid_centres(points, features, start)
    if not centres:
        return start
    cluster = _nearest_centre(features, centres)
    previous, previous_count = cluster, None
    for _ in range(MAX_ITERATIONS):
        assigned = points.select(
            *features, cluster.alias("_cluster"), previous.alias("_previous")
        )
        summary = assigned.groupBy("_cluster").agg(
            count("*").alias("size"),
            count_if(col("_cluster") != col("_previous")).alias("moved"),
            array(*map(avg, features)).alias("centre"),
        )
        clusters = sorted(summary.collect())
        moved, size = (sum(row[name] for row in clusters) for name in ("moved", "size"))
        if previous_count == len(clusters) and moved <= tolerance * size:
            return previous
        spare = (
            _replacement_centres(points, features, cluster, k - len(clusters))
            if len(clusters) < k
            else []
        )
        is_complete = not spare and len(clusters) == len(centres)
        previous = cluster
        previous_count = len(clusters) if is_complete else None
        centres = [row.centre for row in clusters] + spare
        cluster = _nearest_centre(features, centres)
    raise RuntimeError(f"k-means didn't settle in {MAX_ITERATIONS} sweeps")
