"""End-to-end initial load of an empty warehouse, from the CSV exports to the published analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillhouse.analytics.analysis import (
    CONTROL_COLUMNS,
    compute_mart_stats,
    publish_analysis,
)
from tillhouse.functions.money import sum_decimal
from tillhouse.operators.frames import union_tagged
from tillhouse.plans.audit import write_watermark
from tillhouse.plans.landing import land_everything
from tillhouse.plans.mart import load_mart
from tillhouse.plans.ods import load_cleansed
from tillhouse.plans.source_load import load_exports
from tillhouse.quality.counting import require_no_violations
from tillhouse.schemas import AMOUNT_COLUMN, TOTAL_AMOUNT
from tillhouse.settings import FIRST_RUN
from tillhouse.sources.inputs import read_raw
from tillhouse.sources.tables import Warehouse

_AMOUNT_COLUMN_BY_TABLE = AMOUNT_COLUMN | {
    name: sales_column for name, (sales_column, _) in CONTROL_COLUMNS.items()
}
_AMOUNT_COLUMN_BY_TABLE["sales_order_item_flat"] = "item_unit_total"


def _control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    def compute_totals(name: str) -> DataFrame:
        total_amount = (
            sum_decimal(col(_AMOUNT_COLUMN_BY_TABLE[name]).cast(TOTAL_AMOUNT))
            if name in _AMOUNT_COLUMN_BY_TABLE
            else lit(None)
        )
        return tables[name].agg(
            count("*").alias("n_rows"),
            total_amount.cast(TOTAL_AMOUNT).alias("total_amount"),
        )

    return union_tagged({name: compute_totals(name) for name in tables}, "table_name")


def warehouse_first_build(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    analysis_dir: str | None = None,
    run_time: datetime = FIRST_RUN,
) -> DataFrame:
    """Build every layer from the exports, publish the analysis, and return each table's row count and total amount.

    Each stage reads the previous stage's persisted output, so a failure stops all downstream stages. Tables are fully
    overwritten, so the build is safe to rerun. Total amounts match across the cleansed items and all downstream tables.
    The analysis is written to ``analysis_dir``, which defaults to the warehouse. Daily runs resume from ``run_time``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_exports(source_dir, warehouse)
    source = read_raw(spark, f"{warehouse.root}/source")
    landed = land_everything(source, warehouse, run_time)
    cleansed = load_cleansed(landed, warehouse, run_time)
    mart = load_mart(cleansed, warehouse, run_time)
    _, violations, gender_counts = compute_mart_stats(mart)
    require_no_violations(violations)
    analysis_tables = publish_analysis(
        mart, Warehouse(spark, analysis_dir or warehouse.root), gender_counts
    )
    write_watermark(warehouse, run_time)
    layers = {
        "source": source.by_name(),
        "lz": landed.by_name(),
        "ods": cleansed.by_name(),
        "dm": {"sales_order_item_flat": mart},
        "analysis": analysis_tables,
    }
    return union_tagged(
        {layer: _control_totals(tables) for layer, tables in layers.items()}, "layer"
    )
