"""Daily source-to-mart pipelines: one overwrites every layer, the other merges incrementally to keep history."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import UNWANTED_CHARS_PATTERN
from tillhouse.operators.ranges import TimeSlices, TimeWindow
from tillhouse.plans.audit import read_watermark, record_loads, write_watermark
from tillhouse.plans.cleansing import CleansedTables, cleanse
from tillhouse.plans.extracts import narrowed_to
from tillhouse.plans.landing import land_window, load_window
from tillhouse.plans.mart import flatten, load_mart
from tillhouse.plans.merging import merge_into_mart, read_candidate_parents, taken_over
from tillhouse.plans.ods import load_cleansed, read_cleansed
from tillhouse.plans.upserts import merge_cleansed
from tillhouse.quality.rules import collect_check_results, build_baseline_report
from tillhouse.schemas import MART_TABLE
from tillhouse.session import run_concurrently
from tillhouse.settings import INITIAL_HIGH_WATER_MARK, FIRST_RUN, SECOND_RUN
from tillhouse.sources.inputs import RawTables, read_raw
from tillhouse.sources.storage import checkpointed
from tillhouse.sources.tables import Warehouse

# Number of pending windows per source scan. Kept small because each window rereads the whole scan result.
WINDOWS_PER_SCAN = 7


def warehouse_daily_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime = FIRST_RUN,
    interval_days: int = 1,
    from_mark: bool = False,
    pattern: str = UNWANTED_CHARS_PATTERN,
) -> DataFrame:
    """Land, cleanse and flatten the window ending at ``run_time``, and return the new mart.

    Each stage reads the previous stage's published output, so a failure stops downstream stages. Every
    table is fully overwritten and the watermark is updated last, so the run is safe to retry, even when
    its window starts at the watermark (``from_mark``). All layers hold only this window; use
    ``warehouse_cumulative_run`` to keep history.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    window = load_window(warehouse, run_time, interval_days, from_mark)
    landed = land_window(
        read_raw(spark, source_dir), warehouse, window, advance_mark=False
    )
    mart = load_mart(
        load_cleansed(landed, warehouse, window.end, pattern), warehouse, window.end
    )
    write_watermark(warehouse, window.end)
    return mart


def merge_window(
    raw: RawTables,
    warehouse: Warehouse,
    window: TimeWindow,
    pattern: str = UNWANTED_CHARS_PATTERN,
) -> None:
    """Land one window, upsert it into the cleansed tables and the mart, then update the audit and watermark."""
    spark = warehouse.spark
    mart = warehouse.table(MART_TABLE)
    cleansed = cleanse(
        land_window(raw, warehouse, window, advance_mark=False), pattern
    ).by_name()
    batches = run_concurrently(
        spark, {name: partial(checkpointed, df) for name, df in cleansed.items()}
    )
    merged = merge_cleansed(CleansedTables(*batches.values()), warehouse)

    products, orders = (
        merged[name].outcome.drop("action") for name in ("product", "salesorder")
    )
    customers = read_candidate_parents(
        warehouse.table("ods.customer"), orders, "customer_id"
    )
    items = merged["salesorderitem"]
    merge_into_mart(
        mart,
        flatten(CleansedTables(customers, products, orders, items.batch)),
        items.batch_keys,
    )

    check_results = collect_check_results(
        build_baseline_report(read_cleansed(warehouse).by_name()), "ods"
    )
    check_results |= collect_check_results(
        build_baseline_report({"sales_order_item_flat": mart.read()}), "dm"
    )
    record_loads(warehouse, window.end, check_results)
    write_watermark(warehouse, window.end)


def warehouse_cumulative_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime = SECOND_RUN,
    interval_days: int = 1,
    pattern: str = UNWANTED_CHARS_PATTERN,
) -> DataFrame:
    """Upsert every window from the watermark to ``run_time`` into the cleansed tables and the mart.

    Nothing is deleted, and only the id ranges that a window changes are rewritten. The watermark advances after each
    window's mart merge, so a restart replays the incomplete window idempotently. A ``run_time`` at the watermark
    replays the latest window, and an earlier one is a no-op. A new warehouse is seeded with the stored customers and
    the mart from ``source_dir``. Returns the full mart.
    """
    raw = read_raw(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    taken_over(warehouse.table("ods.customer"), source_dir, "stored_customer")
    mart = taken_over(warehouse.table(MART_TABLE), source_dir, "sales_order_item_flat")
    latest = TimeWindow.ending_at(run_time, interval_days)
    watermark = read_watermark(warehouse) or min(INITIAL_HIGH_WATER_MARK, latest.start)
    pending_window = (
        latest
        if watermark == latest.end
        else TimeWindow(watermark, max(watermark, latest.end))
    )
    interval = timedelta(days=interval_days)
    for scan_window in TimeSlices(pending_window, WINDOWS_PER_SCAN * interval):
        windows = TimeSlices(scan_window, interval)
        source = narrowed_to(raw, scan_window) if len(windows) > 1 else raw
        for window in windows:
            merge_window(source, warehouse, window, pattern)
    return mart.read()
