"""Sales aggregations by month, week, day, weekday and hour. Periods are in UTC unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, from_utc_timestamp, rpad

from tillhouse.analytics.measures import order_date, sales_cents, sales_totals
from tillhouse.functions import dates
from tillhouse.functions.money import from_cents, sum_amount
from tillhouse.operators.series import fill_missing_days, rolling_mean
from tillhouse.settings import SHOP_ZONE
from tillhouse.sources.formats import CSV
from tillhouse.sources.inputs import read_mart
from tillhouse.sources.tables import Warehouse

SUMMARY_TABLE = "dm.monthly_sales_summary"
TOTAL_COLUMNS = ("total_sales", "total_orders", "total_qty")


def monthly_sales(mart: DataFrame) -> DataFrame:
    """Aggregate sales, orders and units by month, omitting months without orders."""
    totals = mart.groupBy(
        dates.month_start(order_date()).alias("order_month_start")
    ).agg(*sales_totals())
    label = dates.month_label(col("order_month_start"))
    return totals.select(
        label.alias("order_month"), *TOTAL_COLUMNS, "order_month_start"
    ).orderBy("order_month_start")


def weekly_sales(mart: DataFrame) -> DataFrame:
    """Aggregate sales, orders and units by Monday-to-Sunday week, omitting weeks without orders."""
    totals = mart.groupBy(dates.week_start(order_date()).alias("order_week_start")).agg(
        *sales_totals()
    )
    label = dates.week_label(col("order_week_start"))
    return totals.select(
        label.alias("order_week"), *TOTAL_COLUMNS, "order_week_start"
    ).orderBy("order_week_start")


def to_summary_schema(monthly_df: DataFrame) -> DataFrame:
    """Project the output of ``monthly_sales`` onto the schema of the dashboard's summary table."""
    return monthly_df.select(col("order_month").alias("month"), *TOTAL_COLUMNS)


def sales_monthly(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish sales, orders and units per month as CSV and as the dashboard's summary table."""
    warehouse = Warehouse(spark, warehouse_dir)
    monthly_df = monthly_sales(read_mart(spark, source_dir))
    published = warehouse.table("analysis.sales_monthly", file_format=CSV).replace(
        monthly_df
    )
    warehouse.table(SUMMARY_TABLE).replace(to_summary_schema(published))
    return published


def sales_weekly(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish sales, orders and units per Monday-to-Sunday week as CSV."""
    weekly_df = weekly_sales(read_mart(spark, source_dir))
    return (
        Warehouse(spark, warehouse_dir)
        .table("analysis.sales_weekly", file_format=CSV)
        .replace(weekly_df)
    )


def sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales, orders and units at both monthly and weekly grain in a single scan."""
    periods = read_mart(spark, source_dir).select(
        "order_id",
        "item_unit_total",
        "item_qty_order",
        dates.month_start(order_date()).alias("Monthly"),
        dates.week_start(order_date()).alias("Weekly"),
    )
    by_grain = periods.unpivot(
        periods.columns[:3], ["Monthly", "Weekly"], "grain", "period_start"
    )
    return by_grain.groupBy("grain", "period_start").agg(*sales_totals())


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales, orders and units by day of the week, starting with Monday."""
    mart = read_mart(spark, source_dir)
    totals = mart.groupBy(dates.weekday_position(order_date()).alias("position")).agg(
        *sales_totals()
    )
    labelled = totals.select(
        dates.weekday_name(col("position")).alias("order_day_of_week"), "*"
    )
    return labelled.withColumnRenamed("total_qty", "total_items").orderBy("position")


def sales_by_local_time(
    spark: SparkSession, source_dir: str, *, zone: str = SHOP_ZONE
) -> DataFrame:
    """Aggregate units and sales by local weekday and hour, and count rows whose local and UTC dates differ."""
    local_timestamp = from_utc_timestamp("order_created_at", zone)
    local_date = dates.utc_date(local_timestamp)
    totals = (
        read_mart(spark, source_dir)
        .groupBy(
            dates.weekday_position(local_date).alias("day"),
            dates.utc_hour(local_timestamp).alias("local_hour"),
        )
        .agg(
            count("*").alias("n_rows"),
            F.sum("item_qty_order").alias("total_qty"),
            sum_amount("item_unit_total").alias("total_sales"),
            count_if(local_date != order_date()).alias("n_other_utc_date"),
        )
    )
    padded_name = rpad(
        dates.weekday_name(col("day")), max(map(len, dates.WEEKDAYS)), " "
    )
    return totals.select(padded_name.alias("day_of_week"), *totals.columns[1:])


def daily_sales_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily sales and their seven-day rolling mean, including days without sales."""
    daily_df = (
        read_mart(spark, source_dir)
        .groupBy(order_date().alias("order_date"))
        .agg(sales_cents().alias("cents"))
    )
    return fill_missing_days(daily_df, "order_date").select(
        "order_date",
        from_cents(col("cents")).alias("daily_sales"),
        from_cents(rolling_mean("cents", "order_date", 7)).alias("rolling_7d"),
    )


def aggregate_weekly_cents(mart: DataFrame, *keys: str) -> DataFrame:
    """Sum sales in ``cents`` by ``keys`` and ``order_week_start``, omitting weeks without rows."""
    week = dates.week_start(order_date()).alias("order_week_start")
    return mart.groupBy(*keys, week).agg(sales_cents().alias("cents"))


def weekly_sales_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute weekly sales and their rolling mean over the last four weeks that had orders."""
    return aggregate_weekly_cents(read_mart(spark, source_dir)).select(
        "order_week_start",
        from_cents(col("cents")).alias("total_sales"),
        from_cents(rolling_mean("cents", "order_week_start", 4)).alias("rolling_4w"),
    )
