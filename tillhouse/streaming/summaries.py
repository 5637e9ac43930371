"""Incremental summaries of streamed mart rows. Late-arriving rows update the totals for their month or customer.

Distinct order counts are exact: a state table tracks the orders already seen for each month or customer, and
each batch counts only new ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, min_by, struct, unix_micros, when

from tillhouse import schemas
from tillhouse.analytics.measures import order_date
from tillhouse.functions.dates import month_label
from tillhouse.functions.money import sum_amount
from tillhouse.sources.tables import Warehouse
from tillhouse.streaming.runner import read_stream, run_until_caught_up
from tillhouse.streaming.sinks import AppendOnlyTable, UpsertTable

CUSTOMER_TOTALS = schemas.build_schema(
    customer_id=schemas.LONG,
    customer_name=schemas.STRING,
    first_order_at=schemas.TIMESTAMP,
    last_order_at=schemas.TIMESTAMP,
    frequency=schemas.LONG,
    monetary=schemas.DOUBLE,
)


def _find_new_orders(
    warehouse: Warehouse, batch_df: DataFrame, key: str, batch_id: int
) -> DataFrame:
    """Record the batch's new (``key``, ``order_id``) pairs and return the ``key`` column, one row per new pair."""
    order_keys = batch_df.select(key, "order_id")
    seen_orders = AppendOnlyTable(
        warehouse, f"stream.orders_by_{key}", order_keys.schema, "order_id"
    )
    return seen_orders.append(
        seen_orders.unseen(order_keys, batch_id), batch_id
    ).select(key)


def stream_monthly_summary(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    batch_files: int | None = None,
) -> DataFrame:
    """Incrementally update monthly sales, distinct order counts and units sold from streamed mart rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    summary = UpsertTable(
        warehouse, "stream.monthly_sales_summary", schemas.MONTHLY_SUMMARY, "month"
    )
    stream_df = read_stream(
        spark, source_dir, "sales_order_item_flat", batch_files
    ).select(
        month_label(order_date()).alias("month"),
        "order_id",
        col("item_unit_total").alias("total_sales"),
        col("item_qty_order").alias("total_qty"),
    )
    agg_exprs = [
        sum_amount("total_sales").alias("total_sales"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_qty").alias("total_qty"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_orders = _find_new_orders(
            warehouse, batch_df, "month", batch_id
        ).withColumn("total_orders", lit(1))
        summary.merge_totals(
            [batch_df.drop("order_id"), new_orders], agg_exprs, batch_id
        )

    run_until_caught_up(stream_df, warehouse, "monthly_sales_summary", process_batch)
    return summary.read()


def stream_customer_totals(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    batch_files: int | None = None,
) -> DataFrame:
    """Incrementally update each customer's latest name, first and last order times, order count and total spend."""
    warehouse = Warehouse(spark, warehouse_dir)
    customers = UpsertTable(
        warehouse, "stream.customer_totals", CUSTOMER_TOTALS, "customer_id"
    )
    stream_df = read_stream(
        spark, source_dir, "sales_order_item_flat", batch_files
    ).select(
        "customer_id",
        "customer_name",
        "order_id",
        col("order_created_at").alias("first_order_at"),
        col("order_created_at").alias("last_order_at"),
        col("item_unit_total").alias("monetary"),
    )
    latest_name_sort_key = struct(-unix_micros("last_order_at"), "customer_name")
    agg_exprs = [
        min_by(
            "customer_name", when(isnotnull("last_order_at"), latest_name_sort_key)
        ).alias("customer_name"),
        F.min("first_order_at").alias("first_order_at"),
        F.max("last_order_at").alias("last_order_at"),
        F.sum("frequency").alias("frequency"),
        sum_amount("monetary").alias("monetary"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_orders = _find_new_orders(
            warehouse, batch_df, "customer_id", batch_id
        ).withColumn("frequency", lit(1))
        customers.merge_totals(
            [batch_df.drop("order_id"), new_orders], agg_exprs, batch_id
        )

    run_until_caught_up(stream_df, warehouse, "customer_totals", process_batch)
    return customers.read()
