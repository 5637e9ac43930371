"""Order-level aggregations of the mart and order size metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.dates import WEEKDAYS, utc_date, weekday_name, weekday_position
from tillhouse.functions.text import GENDERS
from tillhouse.operators.frames import create_local_df, with_zero_counts
from tillhouse.operators.series import fill_missing_days, rolling_mean
from tillhouse.sources.inputs import read_mart

LINE_FIELDS = ("item_id", "product_id", "product_sku", "item_qty_order")


def _first_known_gender() -> Column:
    """Return an aggregate expression for the first known gender, ordered by ``item_id``.

    Comparing the minimum ``item_id`` per gender keeps the aggregation buffer numeric, so Spark can use hash
    aggregation; ``min_by`` on a string column would force sort aggregation.
    """
    min_item_ids = {
        g: F.min(when(col("customer_gender") == g, col("item_id"))) for g in GENDERS
    }
    return coalesce(
        *[
            when(item_id == least(*min_item_ids.values()), g)
            for g, item_id in min_item_ids.items()
        ]
    )


def aggregate_orders(mart: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per order with its earliest date, total units, customer gender and ``extra_aggs``."""
    return mart.groupBy("order_id").agg(
        utc_date(F.min("order_created_at")).alias("order_date"),
        F.sum("item_qty_order").alias("order_size"),
        _first_known_gender().alias("customer_gender"),
        *extra_aggs,
    )


def nest_lines(mart: DataFrame) -> DataFrame:
    """Return the ``aggregate_orders`` result with a ``lines`` array sorted by ascending ``item_id``.

    Each order must fit in a single row, which limits it to roughly 25 million lines.
    """
    nested_df = aggregate_orders(
        mart, sort_array(collect_list(struct(*LINE_FIELDS))).alias("lines")
    )
    return nested_df.select(
        *nested_df.columns[:-1],
        size("lines").alias("n_lines"),
        col("lines")[0]["product_id"].alias("first_product_id"),
        "lines",
    )


def unnest_lines(nested_df: DataFrame) -> DataFrame:
    """Explode the output of ``nest_lines`` to one row per line, with a 1-based ``line_no`` within each order."""
    lines_df = nested_df.select("order_id", posexplode("lines").alias("index", "line"))
    return lines_df.select("order_id", (col("index") + 1).alias("line_no"), "line.*")


def order_line_arrays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the mart to one nested record per order, with its date, size and sorted line items."""
    return nest_lines(read_mart(spark, source_dir))


def order_size_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mean units per order by customer gender and for each of the seven weekdays."""
    totals_df = (
        aggregate_orders(read_mart(spark, source_dir))
        .groupBy(
            col("customer_gender").alias("gender"),
            weekday_position("order_date").alias("day"),
        )
        .agg(count("*").alias("n_orders"), F.sum("order_size").alias("units"))
        .withColumn("weekday", weekday_name(col("day")))
    )
    unpivoted_df = totals_df.unpivot(
        ["n_orders", "units"], ["gender", "weekday"], "dimension", "label"
    ).dropna()
    weekdays_df = create_local_df(
        spark,
        [("weekday", name) for name in WEEKDAYS],
        "dimension string, label string",
    )
    position = when(
        col("dimension") == "weekday", array_position(lit(list(WEEKDAYS)), col("label"))
    )
    return with_zero_counts(unpivoted_df, weekdays_df).select(
        "dimension",
        "label",
        position.cast("int").alias("position"),
        "n_orders",
        try_divide("units", "n_orders").alias("avg_order_size"),
    )


def order_size_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the daily mean units per order (0 on days without orders) with 7- and 30-day rolling means."""
    daily_df = (
        aggregate_orders(read_mart(spark, source_dir))
        .groupBy("order_date")
        .agg(
            count("*").alias("n_orders"),
            (F.sum("order_size") / count("*")).alias("avg_order_size"),
        )
    )
    rolling_cols = {
        f"rolling_{n_days}d": rolling_mean("avg_order_size", "order_date", n_days)
        for n_days in (7, 30)
    }
    return fill_missing_days(daily_df, "order_date").withColumns(rolling_cols)
