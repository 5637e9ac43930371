"""Warehouse load metadata: one audit row per table, and the landing watermark."""

import json
import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_if,
    isnull,
    lit,
    struct,
    to_json,
    unix_micros,
)

from tillhouse.operators.frames import create_local_df, union_tagged
from tillhouse.operators.merge import merge
from tillhouse.operators.ranges import EPOCH, MICROSECOND, to_utc_datetime
from tillhouse.schemas import HIGH_WATER_MARK, ID_COLUMN, LOAD_AUDIT
from tillhouse.settings import FIRST_RUN
from tillhouse.sources.inputs import find_input, read_raw
from tillhouse.sources.tables import Warehouse

log = logging.getLogger(__name__)

AUDIT_TABLE = "meta.load_audit"
WATERMARK_TABLE = "meta.high_water_mark"


def merge_audit(
    warehouse: Warehouse, batch: DataFrame, prior_audit: DataFrame | None = None
) -> DataFrame:
    """Upsert audit rows by table name and return the table with each row's ``action``.

    ``prior_audit`` seeds the audit table if the warehouse doesn't have one yet.
    """
    table = warehouse.table(AUDIT_TABLE)
    existing = table.read() if prior_audit is None or table.exists() else prior_audit
    # There is only one row per warehouse table, so merge in a single task to avoid a shuffle.
    return table.replace(merge(existing.coalesce(1), batch.coalesce(1), ["table_name"]))


def record_loads(
    warehouse: Warehouse,
    run_time: datetime,
    check_results: Mapping[str, Mapping[str, int | None]],
    prior_audit: DataFrame | None = None,
) -> None:
    """Record each table in ``check_results`` as loaded at ``run_time``, with its data quality results as JSON."""
    rows = [
        (table, to_utc_datetime(run_time), json.dumps(counts, separators=(",", ":")))
        for table, counts in check_results.items()
    ]
    merge_audit(
        warehouse, create_local_df(warehouse.spark, rows, LOAD_AUDIT), prior_audit
    )


def read_watermark(warehouse: Warehouse) -> datetime | None:
    """Return the timestamp up to which changes have been landed, or None if no watermark is stored."""
    table = warehouse.table(WATERMARK_TABLE)
    row = table.read().select(unix_micros("mark")).first() if table.exists() else None
    return None if row is None else EPOCH + row[0] * MICROSECOND


def write_watermark(warehouse: Warehouse, watermark: datetime) -> None:
    """Record that changes before ``watermark`` have been landed. This is the last step of a landing run."""
    if (previous := read_watermark(warehouse)) and previous > to_utc_datetime(
        watermark
    ):
        log.warning(
            "the high-water mark falls from %s to %s, so later changes count as outstanding",
            previous,
            watermark,
        )
    warehouse.table(WATERMARK_TABLE).replace(
        create_local_df(
            warehouse.spark, [(to_utc_datetime(watermark),)], HIGH_WATER_MARK
        )
    )


def load_audit_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime = FIRST_RUN,
) -> DataFrame:
    """Record row counts and null id counts for the three raw tables, and return the merged audit table."""

    def build_audit_row(name: str, df: DataFrame) -> DataFrame:
        null_ids = count_if(isnull(ID_COLUMN[name]))
        metrics_json = to_json(
            struct(count("*").alias("row_count"), null_ids.alias("null_ids"))
        )
        return df.agg(
            lit(to_utc_datetime(run_time)).alias("last_loaded"),
            metrics_json.alias("data_quality"),
        )

    raw = read_raw(spark, source_dir).by_name()
    batch = union_tagged(
        {f"lz.{name}": build_audit_row(name, df) for name, df in raw.items()},
        "table_name",
    )
    return merge_audit(
        Warehouse(spark, warehouse_dir),
        batch,
        find_input(spark, source_dir, "load_audit"),
    )
