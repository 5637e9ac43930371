"""Product analytics: totals, rankings, best sellers, market basket analysis and products relisted under new ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    format_string,
    isnotnull,
    lit,
)

from tillhouse.functions.money import sum_amount
from tillhouse.functions.text import UNWANTED_CHARS_PATTERN, clean, wrap
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_tagged
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import number_rows, top_n
from tillhouse.sources.formats import CSV
from tillhouse.sources.inputs import read_items, read_mart
from tillhouse.sources.storage import checkpointed
from tillhouse.sources.tables import Warehouse

LABEL_WIDTH = 25


def aggregate_product_totals(mart: DataFrame) -> DataFrame:
    """Sum units and revenue by product id and name; a renamed product has one row per name."""
    return mart.groupBy("product_id", "product_name").agg(
        F.sum("item_qty_order").alias("total_qty_sold"),
        sum_amount("item_unit_total").alias("total_revenue"),
    )


def _ranking_order(metric_col: str) -> list[Column | str]:
    return [desc(metric_col), "product_id", "product_name"]


def product_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute total units and revenue per product, and rank all products by each metric."""
    totals_df = aggregate_product_totals(read_mart(spark, source_dir))
    qty_ranked_df, _ = number_rows(
        totals_df, _ranking_order("total_qty_sold"), "qty_rank"
    )
    ranked_df, _ = number_rows(
        qty_ranked_df, _ranking_order("total_revenue"), "revenue_rank"
    )
    return ranked_df


def top_products(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    size: int = 10,
) -> DataFrame:
    """Return the top products by units and by revenue, with chart labels, and write the units ranking as CSV."""
    totals_df = aggregate_product_totals(read_mart(spark, source_dir))
    rankings = {
        "quantity": top_n(totals_df, _ranking_order("total_qty_sold"), size),
        "revenue": top_n(totals_df, _ranking_order("total_revenue"), size),
    }
    label = format_string(
        "%s\n(ID: %d)", wrap("product_name", LABEL_WIDTH), "product_id"
    )
    ranked_df = checkpointed(
        union_tagged(rankings, "ranking").withColumn("product_label", label)
    )
    qty_ranked_df = (
        ranked_df.filter(col("ranking") == "quantity").drop("ranking").coalesce(1)
    )
    Warehouse(spark, warehouse_dir).table(
        "analysis.top_products", file_format=CSV
    ).replace(qty_ranked_df)
    return ranked_df


def products_bought_together(
    spark: SparkSession, source_dir: str, *, min_orders: int = 2
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with support, confidence and lift.

    Products are deduplicated within each order. Infrequent products cannot be part of a frequent pair, so they are
    pruned before the self-join. Pair counts are partially aggregated before the shuffle, and no order is collected
    into a single row.
    """
    baskets_df = checkpointed(
        read_mart(spark, source_dir).select("order_id", "product_id").distinct()
    )
    n_baskets = lit(baskets_df.select("order_id").distinct().count())
    frequent_df = checkpointed(
        baskets_df.groupBy("product_id").count().filter(col("count") >= min_orders)
    )
    baskets_df = skew_join(
        baskets_df, "product_id", frequent_df, "product_id", "left_semi"
    )
    joined_df = skew_join(
        baskets_df.toDF("order_id", "product_a"),
        "order_id",
        baskets_df.toDF("id", "product_b"),
        "id",
    )
    pairs_df = joined_df.filter("product_a < product_b").groupBy(
        "product_a", "product_b"
    )
    pairs_df = pairs_df.agg(count("*").alias("n_orders")).filter(
        col("n_orders") >= min_orders
    )
    for side in "ab":
        pairs_df = skew_join(
            pairs_df,
            f"product_{side}",
            frequent_df.toDF("id", f"n_orders_{side}"),
            "id",
        )
    n_both, n_a, n_b = map(col, ("n_orders", "n_orders_a", "n_orders_b"))
    metrics = {
        "support": n_both / n_baskets,
        "confidence_ab": n_both / n_a,
        "confidence_ba": n_both / n_b,
    }
    return pairs_df.withColumns(metrics | {"lift": n_both / n_a * n_baskets / n_b})


def product_identity_groups(
    spark: SparkSession, source_dir: str, *, pattern: str = UNWANTED_CHARS_PATTERN
) -> DataFrame:
    """Group product ids that are linked by shared SKUs, directly or transitively.

    These are the relisted products that cleansing deduplicates to one id per SKU. Each id is linked only to
    the SKU's minimum id, so the edge count is linear rather than quadratic in the number of ids per SKU.
    """
    raw_skus_df = (
        read_items(spark, source_dir)
        .filter(isnotnull("product_id"))
        .select("product_id", "product_sku")
    )
    listings_df = checkpointed(
        raw_skus_df.distinct().withColumn("product_sku", clean("product_sku", pattern))
    )
    with_sku_df = listings_df.filter(col("product_sku") != "")
    skus_df = with_sku_df.groupBy("product_sku").agg(
        F.min("product_id").alias("first_id")
    )
    edges_df = skew_join(with_sku_df, "product_sku", skus_df, "product_sku")
    components_df = connected_components(edges_df, "product_id", "first_id")

    # Attribute each SKU to its minimum product id so it is counted once in that id's group.
    sku_flags_df = listings_df.select("product_id", lit(0).alias("skus")).union(
        skus_df.select("first_id", lit(1))
    )
    products_df = sku_flags_df.groupBy("product_id").agg(F.sum("skus").alias("skus"))
    members_df = skew_join(products_df, "product_id", components_df, "node", "left")
    members_df = checkpointed(
        members_df.withColumn("group_id", coalesce("component", "product_id"))
    )
    groups_df = members_df.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("skus").alias("n_skus")
    )
    return skew_join(
        members_df.select("product_id", "group_id"), "group_id", groups_df, "group_id"
    )
