"""Distributions of the mart's measures: summary statistics and data for common charts."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    desc,
    exp,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    percentile,
    rint,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tillhouse.analytics.measures import MEASURES, to_scaled_integer, get_scale_factor
from tillhouse.functions.conditions import all_of
from tillhouse.functions.money import CENTS_PER_UNIT, from_cents, to_cents
from tillhouse.operators.frames import create_local_df, alias_columns, with_zero_counts
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.ranking import uniform_sample
from tillhouse.operators.series import evenly_spaced
from tillhouse.schemas import MART_KEY
from tillhouse.sources.inputs import read_mart

QUARTILES = ("min_value", "q25", "median", "q75", "max_value")
WHISKER_IQR_MULTIPLIER = 1.5

# Density curve margin, bin width and kernel cutoff, as multiples of the bandwidth.
# Binning error is under 0.3% of any single contribution, and the kernel is below 1e-22 beyond the cutoff.
DENSITY_MARGIN = 3
DENSITY_BIN_WIDTH = 1 / 64
DENSITY_KERNEL_CUTOFF = 10


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact summary statistics for the five measures, over all rows and over rows with no zero measure."""
    scaled_df = read_mart(spark, source_dir).select(
        *[to_scaled_integer(name).alias(name) for name in MEASURES]
    )
    scaled_df = scaled_df.withColumns(
        {"all": lit(True), "nonzero": all_of(col(m) != 0 for m in MEASURES)}
    )
    scoped_cols = {
        (scope, name): when(col(scope), col(name))
        for scope in ("all", "nonzero")
        for name in MEASURES
    }
    quartiles = exact_quantiles(
        scaled_df, scoped_cols, [Fraction(k, 4) for k in range(len(QUARTILES))]
    )

    def build_summary(scope: str, name: str) -> Column:
        values = scoped_cols[scope, name]
        scale = get_scale_factor(name)
        quartile_values = [
            float(value / scale) for value in quartiles[scope, name]
        ] or [None] * len(QUARTILES)
        stats = {
            "scope": lit(scope),
            "column_name": lit(name),
            "n": count(values),
            "mean": try_divide(F.sum(values), count(values)) / scale,
            "std": stddev_samp(values) / scale,
            **{
                label: lit(value).cast("double")
                for label, value in zip(QUARTILES, quartile_values, strict=True)
            },
        }
        return struct(*alias_columns(stats))

    return scaled_df.agg(
        array(*[build_summary(*key) for key in scoped_cols]).alias("rows")
    ).select(inline("rows"))


def _top_amounts_in_cents(mart_df: DataFrame, amount_col: str, size: int) -> DataFrame:
    return (
        mart_df.select(to_cents(amount_col).alias("cents"))
        .orderBy(desc("cents"))
        .limit(size)
    )


def top_totals_histogram(
    spark: SparkSession, source_dir: str, *, size: int = 100, bins: int = 50
) -> DataFrame:
    """Build an equal-width histogram of the largest item totals. Only the last bin includes its upper bound."""
    top_totals_df = _top_amounts_in_cents(
        read_mart(spark, source_dir), "item_unit_total", size
    )
    padding = when(F.min("cents") == F.max("cents"), CENTS_PER_UNIT // 2).otherwise(0)
    bounds_df = top_totals_df.agg(
        collect_list("cents").alias("values"),
        (F.min("cents") - padding).alias("low"),
        (F.max("cents") + padding).alias("high"),
    ).filter(isnotnull("low"))
    low = col("low")
    high = col("high")
    bin_no = col("bin_no")

    def is_in_bin(cents: Column) -> Column:
        return (
            least(call_function("div", (cents - low) * bins, high - low), lit(bins - 1))
            == bin_no
        )

    return bounds_df.withColumn(
        "bin_no", explode(sequence(lit(0), lit(bins - 1)))
    ).select(
        "bin_no",
        from_cents(evenly_spaced(low, high, bin_no, bins + 1)).alias("bin_start"),
        from_cents(evenly_spaced(low, high, bin_no + 1, bins + 1)).alias("bin_end"),
        F.size(F.filter("values", is_in_bin)).cast("long").alias("n_values"),
    )


def top_prices_boxplot(
    spark: SparkSession, source_dir: str, *, size: int = 100
) -> DataFrame:
    """Compute box plot statistics for the highest item prices: quartiles, whiskers, outlier counts and mean."""
    # Quartiles and fences are multiples of 1/8 cent, so they are exactly representable as doubles.
    stats_df = _top_amounts_in_cents(
        read_mart(spark, source_dir), "item_price", size
    ).agg(
        collect_list("cents").alias("values"),
        count("*").alias("n"),
        avg("cents").alias("mean"),
        *[percentile("cents", k / 4).alias(QUARTILES[k]) for k in (1, 2, 3)],
    )
    fence_offset = WHISKER_IQR_MULTIPLIER * (col("q75") - col("q25"))
    stats_df = stats_df.withColumns(
        {
            "low_fence": col("q25") - fence_offset,
            "high_fence": col("q75") + fence_offset,
        }
    )
    low_fence = col("low_fence")
    high_fence = col("high_fence")
    inliers = F.filter("values", lambda cents: cents.between(low_fence, high_fence))
    return stats_df.filter(col("n") > 0).select(
        "n",
        *[
            from_cents(col(name)).alias(name)
            for name in ("mean", "q25", "median", "q75")
        ],
        from_cents(least(array_min(inliers), "q25")).alias("low_whisker"),
        from_cents(greatest(array_max(inliers), "q75")).alias("high_whisker"),
        F.size(F.filter("values", lambda cents: cents < low_fence))
        .cast("long")
        .alias("n_low_outliers"),
        F.size(F.filter("values", lambda cents: cents > high_fence))
        .cast("long")
        .alias("n_high_outliers"),
    )


def numeric_density(
    spark: SparkSession, source_dir: str, *, points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth for each non-constant measure.

    No sampling is applied. Rows are aggregated into bins much narrower than the bandwidth, and each bin
    contributes to the grid points within the kernel cutoff, so the cost per row is independent of ``points``.
    """
    unpivoted_df = read_mart(spark, source_dir).unpivot(
        [], list(MEASURES), "column_name", "value"
    )
    bandwidth = stddev_samp("value") * F.pow(count("*"), -0.2)
    stats_df = unpivoted_df.groupBy("column_name").agg(
        count("*").alias("n"),
        bandwidth.alias("bandwidth"),
        (F.min("value") - DENSITY_MARGIN * bandwidth).alias("low"),
        (F.max("value") + DENSITY_MARGIN * bandwidth).alias("high"),
        (F.min("value") < F.max("value")).alias("varies"),
    )
    kde_params_df = broadcast(
        create_local_df(spark, stats_df.filter("varies").collect(), stats_df.schema)
    )

    bins = (
        unpivoted_df.join(kde_params_df, "column_name")
        .groupBy(
            "column_name",
            floor((col("value") - col("low")) / (col("bandwidth") * DENSITY_BIN_WIDTH)),
        )
        .agg(count("*").alias("size"), avg("value").alias("centre"))
        .join(kde_params_df, "column_name")
    )
    x = evenly_spaced(col("low"), col("high"), col("point_no"), points)

    def get_grid_index(n_bandwidths: int) -> Column:
        fraction = (col("centre") + n_bandwidths * col("bandwidth") - col("low")) / (
            col("high") - col("low")
        )
        return rint(least(greatest(fraction, lit(0.0)), lit(1.0)) * (points - 1)).cast(
            "int"
        )

    bin_points_df = bins.withColumn(
        "point_no",
        explode(
            sequence(
                get_grid_index(-DENSITY_KERNEL_CUTOFF),
                get_grid_index(DENSITY_KERNEL_CUTOFF),
            )
        ),
    )
    kernel = exp(-0.5 * F.pow((x - col("centre")) / col("bandwidth"), 2)) / math.sqrt(
        2 * math.pi
    )
    contribution = col("size") * kernel / (col("n") * col("bandwidth"))
    grid_df = kde_params_df.select(
        "column_name", explode(sequence(lit(0), lit(points - 1))).alias("point_no")
    )
    density_df = with_zero_counts(
        bin_points_df.select("column_name", "point_no", contribution.alias("density")),
        grid_df,
    )
    return density_df.join(kde_params_df, "column_name").select(
        "column_name", "point_no", x.alias("x"), "bandwidth", "density"
    )


def mart_sample(
    spark: SparkSession, source_dir: str, *, size: int = 1000, seed: int = 42
) -> DataFrame:
    """Draw a reproducible uniform random sample of mart rows for scatter plots."""
    columns = (*MART_KEY, "customer_id", "product_id", "order_created_at", *MEASURES)
    return uniform_sample(
        read_mart(spark, source_dir).select(*columns), MART_KEY, size, seed
    )
