"""Predicates shared by the cleansing rules and data quality checks."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the given columns is null."""
    return any_of(map(isnull, columns))


def any_negative(columns: Iterable[str]) -> Column:
    """Check whether any of the given columns is negative."""
    return any_of(col(name) < 0 for name in columns)


def modified_before_created() -> Column:
    """Check whether ``modified_at`` is earlier than ``created_at``."""
    return col("modified_at") < col("created_at")
