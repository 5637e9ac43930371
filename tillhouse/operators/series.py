"""Operators for daily and weekly time series.

These run after aggregation, on at most one row per calendar day, so an unpartitioned window is safe
at any data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    sequence,
    when,
)


def fill_missing_days(df: DataFrame, date_column: str) -> DataFrame:
    """Add rows for missing dates between the first and last date, with 0 in all other columns."""
    gap_end = coalesce(
        date_sub(lead(date_column).over(Window.orderBy(date_column)), 1),
        col(date_column),
    )
    filled = df.withColumn("_gap_end", gap_end).withColumn(
        "_day", explode(sequence(date_column, "_gap_end"))
    )
    is_original = col("_day") == col(date_column)
    values = [
        when(is_original, col(name)).otherwise(0).alias(name)
        for name in df.columns
        if name != date_column
    ]
    return filled.select(col("_day").alias(date_column), *values)


def rolling_mean(value_column: str, order_by: str, window_size: int) -> Column:
    """Return the mean over the current row and up to ``window_size - 1`` preceding rows."""
    return avg(value_column).over(
        Window.orderBy(order_by).rowsBetween(1 - window_size, Window.currentRow)
    )


def evenly_spaced(low: Column, high: Column, index: Column, num_points: int) -> Column:
    """Return the value at ``index`` among ``num_points`` evenly spaced values from ``low`` to exactly ``high``."""
    return when(index == num_points - 1, high).otherwise(
        low + (high - low) * index / (num_points - 1)
    )
