"""Count rows that violate data quality rules. Each count is an aggregation, so key skew is not a problem."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillhouse.functions.conditions import any_null


class DataQualityError(ValueError):
    """Raised when rows violate rules required downstream. ``failures`` maps each violated rule to its row count."""

    def __init__(self, failures: Mapping[str, int]):
        super().__init__(
            "\n".join(
                f"{rule} is broken by {count} rows" for rule, count in failures.items()
            )
        )
        self.failures = dict(failures)


def require_no_violations(counts: Mapping[str, int]) -> None:
    """Raise a ``DataQualityError`` listing every rule with a non-zero violation count."""
    if failures := {rule: count for rule, count in sorted(counts.items()) if count}:
        raise DataQualityError(failures)


def _total(weight: Column | str, condition: Column) -> Column:
    return coalesce(
        F.sum(when(condition, col(weight) if isinstance(weight, str) else weight)),
        lit(0),
    )


def count_where(
    df: DataFrame, checks: Mapping[str, Column], weight: str | None = None
) -> DataFrame:
    """Return one ``(check_name, n_rows)`` row per condition, computed in a single scan.

    If ``weight`` is given, sum that column instead of counting rows.
    """
    counts = [
        _total(weight or lit(1), condition).alias(name)
        for name, condition in checks.items()
    ]
    return df.agg(*counts).unpivot([], list(checks), "check_name", "n_rows")


def count_duplicates(
    df: DataFrame, key: Sequence[str], check_name: str, null_fails: bool
) -> DataFrame:
    """Count all rows with a duplicate key, plus rows with a null key if ``null_fails`` is set."""
    key_counts = (
        (df if null_fails else df.dropna(subset=list(key))).groupBy(*key).count()
    )
    return count_where(
        key_counts, {check_name: (col("count") > 1) | any_null(key)}, weight="count"
    )


def compute_orphan_statistics(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return one row of ``n_children``, ``n_null_keys``, ``n_orphans``, ``n_strict`` and ``n_bad_parents``.

    ``n_strict`` follows ``foreign_key NOT IN (parent keys)`` semantics: no rows if any parent key is null, and
    all rows if there are no parents. Spark would broadcast the parent table to evaluate that; counting both
    tables by key needs only one shuffle of partial aggregates. The same counts validate the primary key:
    ``n_bad_parents`` is the number of parent rows with a null or duplicate key.
    """
    combined_keys = child_df.select(
        col(foreign_key).alias("key"), lit(False).alias("is_parent")
    ).union(parent_df.select(parent_key, lit(True)))
    key_counts = combined_keys.groupBy("key").agg(
        count_if(~col("is_parent")).alias("children"),
        count_if("is_parent").alias("parents"),
    )
    has_parent = col("parents") > 0
    n_children = _total("children", lit(True))
    n_orphans = _total("children", isnotnull("key") & ~has_parent)
    n_strict = (
        when(count_if(has_parent) == 0, n_children)
        .when(bool_or(isnull("key") & has_parent), 0)
        .otherwise(n_orphans)
    )
    return key_counts.agg(
        n_children.alias("n_children"),
        _total("children", isnull("key")).alias("n_null_keys"),
        n_orphans.alias("n_orphans"),
        n_strict.alias("n_strict"),
        _total("parents", isnull("key") | (col("parents") > 1)).alias("n_bad_parents"),
    )


def count_key_violations(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
    fk_check_name: str,
    pk_check_name: str,
) -> DataFrame:
    """Return two ``(check_name, n_rows)`` rows: foreign key violations and the parent's primary key violations."""
    statistics = compute_orphan_statistics(
        child_df, foreign_key, parent_df, parent_key
    ).select("n_orphans", "n_bad_parents")
    check_names = [fk_check_name, pk_check_name]
    return statistics.toDF(*check_names).unpivot(
        [], check_names, "check_name", "n_rows"
    )
