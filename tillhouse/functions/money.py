"""Exact arithmetic on monetary amounts.

The mart stores amounts as doubles with cent precision. Summing them as integer cents is as fast as
summing doubles, and the result is deterministic regardless of partitioning or task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint

from tillhouse.schemas import TOTAL_AMOUNT

CENTS_PER_UNIT = 100


def to_cents(amount: str) -> Column:
    """Convert the named amount column to integer cents."""
    return rint(col(amount) * float(CENTS_PER_UNIT)).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert cents to a double amount."""
    return cents / CENTS_PER_UNIT


def cents_to_decimal(cents: Column) -> Column:
    """Convert cents to an exact ``decimal(20,2)`` amount."""
    return (cents.cast("decimal(20,0)") / CENTS_PER_UNIT).cast("decimal(20,2)")


def sum_amount(amount: str) -> Column:
    """Sum a double amount column in integer cents to avoid accumulating floating-point error."""
    return from_cents(F.sum(to_cents(amount)))


def sum_decimal(amount: Column | str) -> Column:
    """Sum a decimal amount column exactly, returning 0 if it has no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_AMOUNT)
