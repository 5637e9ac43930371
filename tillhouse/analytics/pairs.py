"""Pairwise analysis of long-tailed measures, for which sampled scatter plots or Pearson's r are misleading."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    inline,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
)

from tillhouse.analytics.measures import MEASURES, to_scaled_integer, get_scale_factor
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import centred_ranks
from tillhouse.sources.inputs import read_mart
from tillhouse.sources.storage import checkpointed

MEASURE_PAIRS = tuple(combinations(MEASURES, 2))


def _read_scaled_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_mart(spark, source_dir).select(
        *[to_scaled_integer(name).alias(name) for name in MEASURES]
    )


def rank_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute Spearman's rank correlation for each pair of measures, or null if either is constant.

    Only the distinct values of each measure are ranked, and only distinct combinations are joined to the ranks.
    """
    counts_df = checkpointed(
        _read_scaled_measures(spark, source_dir)
        .groupBy(*MEASURES)
        .agg(count("*").alias("n_rows"))
    )
    values_df = counts_df.unpivot("n_rows", list(MEASURES), "series", "value")
    ranks_df = checkpointed(
        centred_ranks(
            values_df.groupBy("series", "value").agg(F.sum("n_rows").alias("n_rows"))
        )
    )
    for name in MEASURES:
        measure_ranks_df = ranks_df.filter(col("series") == name).drop("series")
        counts_df = (
            skew_join(counts_df, name, measure_ranks_df, "value")
            .drop(name)
            .withColumnRenamed("rank", name)
        )

    def sum_of_products(a: str, b: str) -> Column:
        return F.sum(col(a) * col(b) * col("n_rows"))

    def correlate(a: str, b: str) -> Column:
        rho = try_divide(
            sum_of_products(a, b), sqrt(sum_of_products(a, a) * sum_of_products(b, b))
        )
        return struct(
            *alias_columns({"column_a": lit(a), "column_b": lit(b), "rho": rho})
        )

    return counts_df.agg(
        array(*[correlate(*pair) for pair in MEASURE_PAIRS]).alias("cells")
    ).select(inline("cells"))


def pair_histograms(
    spark: SparkSession, source_dir: str, *, bins: int = 50
) -> DataFrame:
    """Compute a 2D histogram over all mart rows for each pair of measures, for a pair plot without sampling.

    Each measure's range is split into equal-width bins. Only non-empty cells are returned, with the bin index
    and lower bound on each axis.
    """
    scaled_df = _read_scaled_measures(spark, source_dir)
    bounds = scaled_df.agg(
        *[array(F.min(name), F.max(name)).alias(name) for name in MEASURES]
    ).first()
    min_values = {name: bounds[name][0] or 0 for name in MEASURES}
    spans = {
        name: max((bounds[name][1] or 0) - min_values[name], 1) for name in MEASURES
    }

    def assign_bin(name: str) -> Column:
        bin_index = call_function(
            "div", (col(name) - min_values[name]) * bins, lit(spans[name])
        )
        return least(bin_index, lit(bins - 1)).cast("int").alias(name)

    def build_axis(side: str, names: list[str]) -> list[Column]:
        origin = lit([min_values[name] / get_scale_factor(name) for name in names])[
            col("pair")
        ]
        bin_width = lit(
            [spans[name] / bins / get_scale_factor(name) for name in names]
        )[col("pair")]
        bin_index = col(f"bin_{side}")
        name = lit(names)[col("pair")]
        return [
            name.alias(f"column_{side}"),
            bin_index,
            (origin + bin_index * bin_width).alias(f"start_{side}"),
        ]

    bin_pairs = array(
        *[
            struct(col(a).alias("bin_a"), col(b).alias("bin_b"))
            for a, b in MEASURE_PAIRS
        ]
    )
    binned_df = scaled_df.select(*map(assign_bin, MEASURES)).select(
        posexplode(bin_pairs).alias("pair", "cell")
    )
    counts_df = binned_df.groupBy("pair", "cell.bin_a", "cell.bin_b").agg(
        count("*").alias("n_rows")
    )
    return counts_df.select(
        *build_axis("a", [a for a, _ in MEASURE_PAIRS]),
        *build_axis("b", [b for _, b in MEASURE_PAIRS]),
        "n_rows",
    )
