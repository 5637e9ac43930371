"""Upserting a batch into a keyed table, and diffing two tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

MERGE_ACTIONS = ("inserted", "updated", "unchanged", "kept")


def merge(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    preserve: Sequence[str] = (),
    compare_as: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Upsert ``batch`` into ``target``. Both must have the same columns and unique, non-null keys.

    Batch values, including nulls, overwrite matched rows except for the columns in ``preserve``. The
    added column ``action`` is ``inserted`` (batch only), ``kept`` (target only), ``updated`` or
    ``unchanged``; ``compare_as`` converts columns before they are compared. Keys are unique on both
    sides, so the join is not skewed.
    """
    value_columns = [name for name in target.columns if name not in key]
    stored_df = target.select(*key, struct(*value_columns).alias("stored"))
    incoming_df = batch.select(*key, struct(*value_columns).alias("incoming"))
    converters = {
        name: (compare_as or {}).get(name, col)
        for name in value_columns
        if name not in preserve
    }

    def merge_column(name: str) -> Column:
        preferred, fallback = (
            ("stored", "incoming") if name in preserve else ("incoming", "stored")
        )
        value = when(isnotnull(preferred), col(f"{preferred}.{name}"))
        return value.otherwise(col(f"{fallback}.{name}")).alias(name)

    def build_comparison_struct(side: str) -> Column:
        return struct(
            *[
                convert(f"{side}.{name}").alias(name)
                for name, convert in converters.items()
            ]
        )

    action = (
        when(isnull("stored"), "inserted")
        .when(isnull("incoming"), "kept")
        .when(
            build_comparison_struct("stored").eqNullSafe(
                build_comparison_struct("incoming")
            ),
            "unchanged",
        )
        .otherwise("updated")
    )
    columns = [name if name in key else merge_column(name) for name in target.columns]
    return stored_df.join(incoming_df, list(key), "full").select(
        *columns, action.alias("action")
    )


def multiset_difference(
    left_df: DataFrame,
    right_df: DataFrame,
    side_labels: Sequence[str] = ("left", "right"),
) -> DataFrame:
    """Return the rows whose counts differ between two tables, with the ``side`` that has more and its ``surplus``.

    This is ``EXCEPT ALL`` in both directions, computed in one aggregation that combines duplicates before
    the shuffle.
    """
    signed_df = left_df.withColumn("_sign", lit(1)).unionByName(
        right_df.withColumn("_sign", lit(-1))
    )
    net_counts_df = signed_df.groupBy(*left_df.columns).agg(
        F.sum("_sign").alias("_balance")
    )
    side = when(col("_balance") > 0, side_labels[0]).otherwise(side_labels[1])
    return net_counts_df.filter(col("_balance") != 0).select(
        *left_df.columns, side.alias("side"), F.abs("_balance").alias("surplus")
    )
