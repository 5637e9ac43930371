"""Customer analytics: gender breakdown, email domains and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    first,
    isnotnull,
    month,
    year,
)

from tillhouse.analytics.measures import order_date, sales_cents
from tillhouse.functions.dates import month_label, month_start
from tillhouse.functions.money import from_cents, sum_amount
from tillhouse.functions.text import email_domain
from tillhouse.operators.ranking import top_n
from tillhouse.sources.inputs import read_mart


def gender_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the share of item rows, order count and mean order total for each non-null gender.

    The mean is computed over item rows, so each order is weighted by its number of items.
    """
    gender_stats_df = (
        read_mart(spark, source_dir)
        .filter(isnotnull("customer_gender"))
        .groupBy("customer_gender")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("order_id").alias("n_orders"),
            (sum_amount("order_total") / count("*")).alias("avg_order_total"),
        )
    )
    share = col("n_rows") / F.sum("n_rows").over(Window.partitionBy())
    return gender_stats_df.select(
        "customer_gender", "n_rows", share.alias("share"), "n_orders", "avg_order_total"
    )


def top_email_domains(
    spark: SparkSession, source_dir: str, *, size: int = 10
) -> DataFrame:
    """Return the top email domains by order item count, with their distinct customer counts."""
    domain_counts_df = (
        read_mart(spark, source_dir)
        .groupBy(email_domain("customer_email").alias("email_domain"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct("customer_id").alias("n_customers"),
        )
    )
    return top_n(domain_counts_df, [desc("n_rows"), "email_domain"], size)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by first purchase month.

    Rows are pre-aggregated by customer and month to limit skew: even the most active customer's
    window partition holds at most one row per month.
    """
    customer_months_df = (
        read_mart(spark, source_dir)
        .groupBy("customer_id", month_start(order_date()).alias("month"))
        .agg(sales_cents().alias("cents"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohort_months_df = customer_months_df.groupBy("cohort", "month").agg(
        count("*").alias("n_active"), from_cents(F.sum("cents")).alias("total_sales")
    )
    months_since = (
        12 * (year("month") - year("cohort")) + month("month") - month("cohort")
    )
    cohort_size = first("n_active").over(Window.partitionBy("cohort").orderBy("month"))
    return cohort_months_df.withColumn("cohort_size", cohort_size).select(
        month_label(col("cohort")).alias("cohort_month"),
        months_since.alias("months_since"),
        "cohort_size",
        "n_active",
        (col("n_active") / col("cohort_size")).alias("retention"),
        "total_sales",
    )
