"""Row-level feature engineering on the mart for modelling and charts."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.analytics.measures import order_date
from tillhouse.functions import dates
from tillhouse.functions.money import to_cents
from tillhouse.functions.text import GENDERS, email_domain
from tillhouse.operators.quantiles import exact_quantiles, exceeds_quantile
from tillhouse.quality.counting import count_where
from tillhouse.schemas import MART, MART_KEY
from tillhouse.sources.inputs import read_mart
from tillhouse.sources.tables import Warehouse

HIGH_VALUE_QUANTILE = Fraction(4, 5)
UNKNOWN_GENDER = "Unknown"


def _gender_or_unknown() -> Column:
    return coalesce("customer_gender", lit(UNKNOWN_GENDER))


def gender_conditions() -> dict[str, Column]:
    """Return a predicate per gender, for computing ``with_features``'s ``gender_counts`` in an existing scan."""
    return {name: _gender_or_unknown() == name for name in (*GENDERS, UNKNOWN_GENDER)}


def with_features(
    mart: DataFrame, gender_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Add date parts, two high-value flags, the email domain and an encoded gender to every mart row.

    ``high_value_item`` flags totals above the mart's exact 80th percentile. ``gender_encoded`` label-encodes
    the observed genders in alphabetical order, treating null as ``Unknown``.
    """
    total_cents = to_cents("item_unit_total")
    quantiles = exact_quantiles(mart, {"total": total_cents}, [HIGH_VALUE_QUANTILE])[
        "total"
    ] or [Fraction(0)]
    gender_counts = gender_counts or dict(
        count_where(mart, gender_conditions()).collect()
    )
    preceding_flags = [
        (_gender_or_unknown() > name).cast("int")
        for name, n_rows in gender_counts.items()
        if n_rows
    ]
    date_col = col("order_date")
    return mart.withColumn("order_date", order_date()).withColumns(
        {
            "order_month": dates.month_label(date_col),
            "order_day_of_week": dates.weekday_name(dates.weekday_position(date_col)),
            "order_hour": dates.utc_hour("order_created_at"),
            "order_week": dates.week_label(dates.week_start(date_col)),
            "high_value_item": exceeds_quantile(total_cents, quantiles[0]),
            "over_100": col("item_unit_total") > 100,
            "email_domain": email_domain("customer_email"),
            "gender_encoded": sum(preceding_flags, lit(0)),
        }
    )


def mart_features(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the mart with its features as Parquet and return the key and feature columns."""
    features_df = with_features(read_mart(spark, source_dir))
    published_df = (
        Warehouse(spark, warehouse_dir)
        .table("analysis.mart_features")
        .replace(features_df)
    )
    return published_df.drop(*[name for name in MART.names if name not in MART_KEY])
