"""Approximate aggregations using mergeable sketches, for marts where exact results are too expensive.

Each job scans the mart once and shuffles fixed-size sketches instead of keys or values. Sketches are
merged in two stages so that no single task receives a sketch from every input partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
)

from tillhouse.analytics.measures import MEASURES, order_date
from tillhouse.functions.dates import month_label, month_start
from tillhouse.functions.text import email_domain
from tillhouse.sources.inputs import read_mart

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

PERCENTILES = (5, 20, 25, 40, 50, 60, 75, 80, 95)
# A KLL sketch of this size has a rank error under 0.02% at 99% confidence; 0.1% is 14 standard errors.
QUANTILE_SKETCH_SIZE = 16_384

# Tracking 1500 keys bounds the count error at 0.2% of the rows. A reporting threshold of 0.75% therefore
# includes every key with at least 1% of the rows and excludes every key with under 0.5%.
MAX_TRACKED_KEYS = 1500
MIN_REPORTED_SHARE = 0.0075

MERGE_GROUPS = 1024


def _merge_group() -> Column:
    """Return the grouping key for the first merge stage, derived from the partition ID."""
    return pmod(spark_partition_id(), MERGE_GROUPS)


def approx_monthly_distincts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct order, customer and product counts per month and overall (period ``all``)."""
    id_columns = {
        "n_orders": "order_id",
        "n_customers": "customer_id",
        "n_products": "product_id",
    }
    sketches = [
        hll_sketch_agg(column, DISTINCT_SKETCH_BITS).alias(name)
        for name, column in id_columns.items()
    ]
    monthly_sketches = (
        read_mart(spark, source_dir)
        .withColumn("group", _merge_group())
        .groupBy(month_start(order_date()).alias("month"), "group")
        .agg(count("*").alias("n_rows"), *sketches)
    )
    period = explode(array(month_label(col("month")), lit("all")))
    default_total = spark.range(0, 1, numPartitions=1).select(
        lit("all").alias("period"), lit(0).alias("n_rows")
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
        for name in id_columns
    ]
    return (
        monthly_sketches.withColumn("period", period)
        .unionByName(default_total, allowMissingColumns=True)
        .groupBy("period")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def approx_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the quartiles, quintiles and tail percentiles of the five measures, within 0.1% rank error."""
    measures = read_mart(spark, source_dir).select(
        *[col(name).cast("double") for name in MEASURES]
    )
    sketches = (
        measures.withColumn("group", _merge_group())
        .groupBy("group")
        .agg(
            *[
                kll_sketch_agg_double(name, QUANTILE_SKETCH_SIZE).alias(name)
                for name in MEASURES
            ]
        )
        .unpivot([], list(MEASURES), "column_name", "sketch")
        .groupBy("column_name")
        .agg(kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([pct / 100 for pct in PERCENTILES])
    )
    percentiles = explode(map_from_arrays(lit(list(PERCENTILES)), estimates)).alias(
        "percent", "value"
    )
    quantiles_df = sketches.select(
        "column_name", kll_sketch_get_n_double("sketch").alias("n"), percentiles
    )
    return quantiles_df.select("column_name", "percent", "n", "value")


def approx_frequent_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the products, customers and email domains that appear in roughly 1% or more of the mart's rows."""
    keys = read_mart(spark, source_dir).select(
        col("product_id").cast("string"),
        col("customer_id").cast("string"),
        email_domain("customer_email").alias("email_domain"),
    )
    sketches = [
        expr(f"approx_top_k_accumulate({name}, {MAX_TRACKED_KEYS})").alias(name)
        for name in keys.columns
    ]
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_KEYS}), {MAX_TRACKED_KEYS})"
    )
    return (
        keys.withColumn("group", _merge_group())
        .groupBy("group")
        .agg(count("*").alias("n"), *sketches)
        .unpivot("n", keys.columns, "key_name", "sketch")
        .groupBy("key_name")
        .agg(F.sum("n").alias("n"), top_k.alias("leaders"))
        .select("key_name", "n", inline("leaders").alias("key_value", "n_rows"))
        .filter(col("n_rows") >= MIN_REPORTED_SHARE * col("n"))
        .drop("n")
    )
