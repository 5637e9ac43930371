"""Analysis job: validate the mart, then publish the standard output tables together."""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tillhouse.analytics.features import gender_conditions, with_features
from tillhouse.analytics.rfm import score_customers
from tillhouse.analytics.sales import (
    SUMMARY_TABLE,
    to_summary_schema,
    monthly_sales,
    weekly_sales,
)
from tillhouse.functions.conditions import any_of
from tillhouse.functions.money import sum_amount
from tillhouse.operators.frames import create_local_df, union_tagged
from tillhouse.quality.counting import (
    DataQualityError,
    count_where,
    require_no_violations,
)
from tillhouse.quality.rules import build_analysis_checks
from tillhouse.session import run_concurrently
from tillhouse.sources.formats import CSV, PARQUET, FileFormat
from tillhouse.sources.inputs import read_mart
from tillhouse.sources.tables import StagedWrite, Warehouse

log = logging.getLogger(__name__)

INVALID_ROWS = "invalid_rows"

# Sales and order-count columns of each output. Their totals must reconcile with the mart.
CONTROL_COLUMNS = {
    "mart_features": ("item_unit_total", None),
    "customer_rfm": ("monetary", "frequency"),
    "sales_monthly": ("total_sales", "total_orders"),
    "sales_weekly": ("total_sales", "total_orders"),
    "monthly_sales_summary": ("total_sales", "total_orders"),
}


def compute_mart_stats(
    mart_df: DataFrame,
) -> tuple[int, dict[str, int], dict[str, int]]:
    """Return the invalid row count, violation counts per rule and row counts per gender in a single scan."""
    checks = build_analysis_checks(mart_df.columns)
    gender_filters = gender_conditions()
    counts = dict(
        count_where(
            mart_df, checks | gender_filters | {INVALID_ROWS: any_of(checks.values())}
        ).collect()
    )
    return (
        counts[INVALID_ROWS],
        {name: counts[name] for name in checks},
        {name: counts[name] for name in gender_filters},
    )


def publish_analysis(
    mart_df: DataFrame, warehouse: Warehouse, gender_counts: Mapping[str, int]
) -> dict[str, DataFrame]:
    """Overwrite the five output tables and return their DataFrames. All are staged before any is published."""

    def stage_output(
        name: str, transform: Callable[[DataFrame], DataFrame], file_format: FileFormat
    ) -> StagedWrite:
        return warehouse.table(f"analysis.{name}", file_format=file_format).stage(
            transform(mart_df)
        )

    output_specs = {
        "mart_features": (partial(with_features, gender_counts=gender_counts), PARQUET),
        "customer_rfm": (score_customers, CSV),
        "sales_monthly": (monthly_sales, CSV),
        "sales_weekly": (weekly_sales, CSV),
    }
    staged_writes = run_concurrently(
        warehouse.spark,
        {
            name: partial(stage_output, name, *spec)
            for name, spec in output_specs.items()
        },
    )
    summary_df = to_summary_schema(staged_writes["sales_monthly"].rows)
    staged_writes["monthly_sales_summary"] = warehouse.table(SUMMARY_TABLE).stage(
        summary_df
    )
    return {name: staged.publish() for name, staged in staged_writes.items()}


def _control_totals(df: DataFrame, sales_col: str, orders_col: str | None) -> DataFrame:
    total_orders = (
        coalesce(F.sum(orders_col), lit(0)) if orders_col else lit(None).cast("long")
    )
    return df.agg(
        count("*").alias("n_rows"),
        coalesce(sum_amount(sales_col), lit(0.0)).alias("total_sales"),
        total_orders.alias("total_orders"),
    )


def analysis_job(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the mart, then publish features, RFM scores, monthly and weekly sales and the summary.

    Returns the invalid row count and each output's control totals. If any row is invalid, nothing is
    published and all rule violations are logged, or raised as a ``DataQualityError`` if ``strict`` is set.
    """
    mart_df = read_mart(spark, source_dir, since)
    n_invalid, violation_counts, gender_counts = compute_mart_stats(mart_df)
    invalid_totals = [(n_invalid, None, None)]
    totals = {
        INVALID_ROWS: create_local_df(
            spark,
            invalid_totals,
            "n_rows bigint, total_sales double, total_orders bigint",
        )
    }
    try:
        require_no_violations(violation_counts)
    except DataQualityError as error:
        if strict:
            raise
        log.error(
            "the mart isn't fit for analysis, so nothing is published:\n%s", error
        )
    else:
        published = publish_analysis(
            mart_df, Warehouse(spark, warehouse_dir), gender_counts
        )
        totals |= {
            name: _control_totals(df, *CONTROL_COLUMNS[name])
            for name, df in published.items()
        }
    return union_tagged(totals, "output_name")
