"""Recency, frequency and monetary (RFM) analysis: quintile scores, segments, top customers and clusters."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    call_function,
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    log1p,
    stddev_pop,
    when,
)

from tillhouse.analytics.measures import sales_cents
from tillhouse.functions.dates import epoch_day
from tillhouse.functions.money import from_cents, to_cents
from tillhouse.operators.frames import create_local_df, union_tagged, with_zero_counts
from tillhouse.operators.kmeans import kmeans
from tillhouse.operators.quantiles import exact_quantiles, quantile_bin
from tillhouse.operators.ranking import number_rows, top_n
from tillhouse.sources.formats import CSV
from tillhouse.sources.inputs import read_mart
from tillhouse.sources.storage import checkpointed
from tillhouse.sources.tables import Warehouse

SCORE_LEVELS = 5

# Segment name -> exclusive lower bound on the RFM score, ordered from best to worst.
SEGMENTS = {
    "Champions": 500,
    "Loyal Customers": 400,
    "Potential Loyalist": 200,
    "Needs Attention": 100,
    "At Risk": 0,
}

# The name is part of the key, so a renamed customer is scored once under each name.
CUSTOMER_KEY_COLUMNS = ("customer_id", "customer_name")


def aggregate_customer_activity(mart: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``last_order_date``, ``frequency`` (distinct orders) and spend in ``cents`` per customer."""
    return mart.groupBy(*keys).agg(
        F.max("order_created_at").alias("last_order_date"),
        count_distinct("order_id").alias("frequency"),
        sales_cents().alias("cents"),
    )


def assign_segment(score: Column) -> Column:
    """Return the name of the highest segment that an RFM score qualifies for."""
    return coalesce(
        *[when(score > threshold, name) for name, threshold in SEGMENTS.items()]
    )


def score_customers(mart: DataFrame) -> DataFrame:
    """Score every customer from 1 to 5 on each RFM measure using exact quintiles, and assign a segment.

    Recency is measured in days before the mart's latest order. Tied values get the same score, so a
    measure with many ties uses fewer than five levels. Lifetime value is the average order value
    times the order count, which equals total spend to date.
    """
    activity = checkpointed(aggregate_customer_activity(mart, *CUSTOMER_KEY_COLUMNS))
    # Recency is the negated epoch day minus a constant offset: the lowest quantile edge of that series.
    measures = {
        "recency": -epoch_day("last_order_date"),
        "frequency": col("frequency"),
        "spend": col("cents"),
    }
    edges = exact_quantiles(
        activity, measures, [Fraction(k, SCORE_LEVELS) for k in range(SCORE_LEVELS + 1)]
    )
    bins = {
        name: quantile_bin(measure, edges[name]) for name, measure in measures.items()
    }
    monetary = from_cents(col("cents"))
    scored = activity.select(
        *CUSTOMER_KEY_COLUMNS,
        "last_order_date",
        "frequency",
        monetary.alias("monetary"),
        (measures["recency"] - int(min(edges["recency"], default=0))).alias(
            "recency_days"
        ),
        (SCORE_LEVELS - bins["recency"]).alias("r_score"),
        (bins["frequency"] + 1).alias("f_score"),
        (bins["spend"] + 1).alias("m_score"),
    )
    score = 100 * col("r_score") + 10 * col("f_score") + col("m_score")
    return scored.withColumns(
        {
            "rfm_score": score,
            "segment": assign_segment(score),
            "avg_order_value": col("monetary") / col("frequency"),
            "cltv_score": col("monetary"),
        }
    )


def customer_rfm(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish every customer's recency, frequency and spend scores, segment and lifetime value as CSV."""
    scores = score_customers(read_mart(spark, source_dir))
    return (
        Warehouse(spark, warehouse_dir)
        .table("analysis.customer_rfm", file_format=CSV)
        .replace(scores)
    )


def rfm_segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate customer count and spend per RFM segment, from best to worst, including empty segments."""
    customers = score_customers(read_mart(spark, source_dir)).select(
        "segment", lit(1).alias("n_customers"), to_cents("monetary").alias("cents")
    )
    segments = with_zero_counts(
        customers,
        create_local_df(spark, [(name,) for name in SEGMENTS], "segment string"),
    )
    position = array_position(lit(list(SEGMENTS)), col("segment")).cast("int")
    return segments.select(
        position.alias("position"),
        "segment",
        "n_customers",
        from_cents(col("cents")).alias("total_sales"),
    ).orderBy("position")


def top_customers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    size: int = 10,
    cltv_size: int = 5,
) -> DataFrame:
    """Rank the top customers by order frequency, spend and lifetime value.

    The ranking by spend is also published as CSV.
    """
    activity = aggregate_customer_activity(
        read_mart(spark, source_dir), *CUSTOMER_KEY_COLUMNS
    ).drop("last_order_date")
    rankings = {
        "frequency": ("frequency", size),
        "monetary": ("cents", size),
        "cltv": ("cents", cltv_size),
    }
    top_dfs = {
        name: top_n(activity, [desc(metric), *CUSTOMER_KEY_COLUMNS], n)
        for name, (metric, n) in rankings.items()
    }
    monetary = from_cents(col("cents"))
    spend_columns = {
        "monetary": monetary,
        "avg_order_value": monetary / col("frequency"),
    }
    ranked = checkpointed(
        union_tagged(top_dfs, "ranking").withColumns(spend_columns).drop("cents")
    )
    top_spenders = (
        ranked.filter(col("ranking") == "monetary").drop("ranking").coalesce(1)
    )
    Warehouse(spark, warehouse_dir).table(
        "analysis.top_customers", file_format=CSV
    ).replace(top_spenders)
    return ranked


def rfm_clusters(
    spark: SparkSession, source_dir: str, *, clusters: int = 5
) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardised recency, frequency and spend.

    Clusters are initialised from equal-sized buckets ordered by spend, so no random seed is needed.
    """
    activity = aggregate_customer_activity(read_mart(spark, source_dir), "customer_id")
    ranked, customer_count = number_rows(
        activity, ["cents", "customer_id"], "spend_rank"
    )
    latest_day = ranked.agg(F.max(epoch_day("last_order_date"))).first()[0] or 0
    customers = ranked.select(
        "customer_id",
        (latest_day - epoch_day("last_order_date")).alias("recency_days"),
        "frequency",
        from_cents(col("cents")).alias("monetary"),
        "spend_rank",
    )
    log_features = {
        f"scaled_{name}": log1p(name)
        for name in ("recency_days", "frequency", "monetary")
    }
    feature_stats = customers.agg(
        *[array(avg(expr), stddev_pop(expr)) for expr in log_features.values()]
    ).first()
    scaled_df = customers.withColumns(
        {
            name: (expr - mean) / stddev if stddev else lit(0.0)
            for (name, expr), (mean, stddev) in zip(
                log_features.items(), feature_stats, strict=True
            )
        }
    )
    initial_cluster = call_function(
        "div", (col("spend_rank") - 1) * clusters, lit(max(customer_count, 1))
    )
    cluster = kmeans(
        scaled_df, list(log_features), initial_cluster.cast("int"), clusters
    )
    return scaled_df.select(
        "customer_id", "recency_days", "frequency", "monetary", cluster.alias("cluster")
    )
