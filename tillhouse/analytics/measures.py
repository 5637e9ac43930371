"""Numeric mart measures and column expressions shared across analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import CENTS_PER_UNIT, sum_amount, to_cents
from tillhouse.schemas import MART_AMOUNTS

MEASURES = (
    "order_total",
    "total_qty_ordered",
    "item_price",
    "item_qty_order",
    "item_unit_total",
)


def to_scaled_integer(measure: str) -> Column:
    """Convert a measure to an integer (cents for amounts, units for quantities) for exact arithmetic."""
    return to_cents(measure) if measure in MART_AMOUNTS else col(measure).cast("long")


def get_scale_factor(measure: str) -> int:
    """Return the divisor that converts a ``to_scaled_integer`` value back to its original unit."""
    return CENTS_PER_UNIT if measure in MART_AMOUNTS else 1


def order_date() -> Column:
    """Return the order's creation date in UTC."""
    return utc_date("order_created_at")


def sales_cents() -> Column:
    """Return an aggregate expression for sales in cents, summing item totals rather than order header totals."""
    return F.sum(to_cents("item_unit_total"))


def sales_totals() -> list[Column]:
    """Return aggregate expressions for ``total_sales``, ``total_orders`` and ``total_qty``."""
    return [
        sum_amount("item_unit_total").alias("total_sales"),
        count_distinct("order_id").alias("total_orders"),
        F.sum("item_qty_order").alias("total_qty"),
    ]
