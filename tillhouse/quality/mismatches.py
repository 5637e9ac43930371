"""Reconciliation reports that list records with inconsistent values."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.conditions import is_true
from tillhouse.functions.money import cents_to_decimal, to_cents
from tillhouse.operators.joins import skew_join
from tillhouse.operators.merge import multiset_difference
from tillhouse.operators.ranges import TimeWindow
from tillhouse.plans.extracts import changed_items_by_slice, touched_order_items
from tillhouse.schemas import TOTAL_AMOUNT
from tillhouse.settings import INITIAL_HIGH_WATER_MARK, FIRST_RUN, SLICE_MINUTES
from tillhouse.sources.inputs import read_items, read_mart, read_orders


def dq_line_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find item rows whose quantity isn't positive or whose line total isn't quantity times price."""
    items = read_items(spark, source_dir).select(
        "item_id", "order_id", "qty_ordered", "price", "line_total"
    )
    difference = (col("line_total") - col("qty_ordered") * col("price")).cast(
        TOTAL_AMOUNT
    )
    check_columns = {
        "difference": difference,
        "bad_qty": is_true(col("qty_ordered") <= 0),
        "bad_total": is_true(difference != 0),
    }
    return items.withColumns(check_columns).filter(col("bad_qty") | col("bad_total"))


def dq_timestamp_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find items whose ``created_at`` or ``modified_at`` differs from at least one version of their order.

    These mismatches are why incremental extracts must track changes in both tables.
    """
    items = read_items(spark, source_dir).select(
        "item_id", "order_id", "created_at", "modified_at"
    )
    orders = read_orders(spark, source_dir).select(
        "id",
        col("created_at").alias("order_created_at"),
        col("modified_at").alias("order_modified_at"),
    )
    return skew_join(items, "order_id", orders, "id").filter(
        (col("created_at") != col("order_created_at"))
        | (col("modified_at") != col("order_modified_at"))
    )


def dq_order_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find mart orders whose header total (in cents) or quantity differs from the sum of their items."""
    order_totals = (
        read_mart(spark, source_dir)
        .groupBy("order_id")
        .agg(
            count("*").alias("n_items"),
            F.max(to_cents("order_total")).alias("header_cents"),
            F.sum(to_cents("item_unit_total")).alias("items_cents"),
            F.max("total_qty_ordered").alias("header_qty"),
            F.sum("item_qty_order").alias("items_qty"),
        )
    )
    diff_cents = col("header_cents") - col("items_cents")
    return order_totals.filter(
        (diff_cents != 0) | (col("header_qty") != col("items_qty"))
    ).select(
        "order_id",
        "n_items",
        cents_to_decimal(col("header_cents")).alias("header_total"),
        cents_to_decimal(col("items_cents")).alias("items_total"),
        cents_to_decimal(diff_cents).alias("total_gap"),
        "header_qty",
        "items_qty",
    )


def load_diff(
    spark: SparkSession,
    source_dir: str,
    *,
    start: datetime = INITIAL_HIGH_WATER_MARK,
    end: datetime = FIRST_RUN,
    slice_minutes: int = SLICE_MINUTES,
) -> DataFrame:
    """Diff the time-sliced and whole-order item extracts for a time window, taking duplicates into account."""
    orders = read_orders(spark, source_dir)
    items = read_items(spark, source_dir)
    window = TimeWindow(start, end)
    sliced_items = changed_items_by_slice(
        orders, items, window.sliced(slice_minutes)
    ).drop("slice_no")
    return multiset_difference(
        sliced_items,
        touched_order_items(orders, items, window),
        ("sliced", "whole_orders"),
    )
