"""Backfill the landing zone for days with missed runs."""

from datetime import date, datetime
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import DateType

from tillhouse.functions.dates import utc_date
from tillhouse.operators.frames import union_all, union_tagged, with_zero_counts
from tillhouse.operators.ranges import TimeSlices, TimeWindow, to_utc_datetime
from tillhouse.plans import extracts
from tillhouse.plans.audit import (
    AUDIT_TABLE,
    read_watermark,
    record_loads,
    write_watermark,
)
from tillhouse.plans.landed import get_recorded_windows, record_windows, merge_windows
from tillhouse.quality.rules import collect_check_results, build_baseline_report
from tillhouse.schemas import extend_schema
from tillhouse.session import run_concurrently
from tillhouse.settings import CATCH_UP_RUN, INITIAL_HIGH_WATER_MARK
from tillhouse.sources.inputs import RawTables, find_input, read_raw
from tillhouse.sources.storage import checkpointed
from tillhouse.sources.tables import Table, Warehouse, publish_all

LANDING_TABLES = ("lz.customer", "lz.salesorder", "lz.salesorderitem")
MINUTES_PER_DAY = 24 * 60


def _day_label(day: TimeWindow) -> str:
    return f"day-{day.start.date()}"


def _window_day(days: TimeSlices, slice_column: str) -> Column:
    return utc_date(days.start_of(col(slice_column))).alias("window_day")


def first_backfill_day(audit: DataFrame) -> date:
    """Return the earliest ``last_loaded`` date of the landing tables, defaulting to the initial watermark."""
    landing_audit = audit.filter(col("table_name").startswith("lz."))
    return (
        landing_audit.agg(F.min(utc_date("last_loaded"))).first()[0]
        or INITIAL_HIGH_WATER_MARK.date()
    )


def _warehouse_backfill_start(warehouse: Warehouse) -> date:
    # A run that wrote its audit rows but not its watermark is incomplete, so use the earlier date.
    audit_date = first_backfill_day(warehouse.table(AUDIT_TABLE).read())
    watermark = read_watermark(warehouse)
    return audit_date if watermark is None else min(audit_date, watermark.date())


def _missing_days(table: Table, days: TimeSlices) -> dict[int, TimeWindow]:
    """Return the days not fully loaded into the table, across all landing jobs, keyed by slice number."""
    loaded = merge_windows(chain.from_iterable(get_recorded_windows(table).values()))
    return {
        number: day
        for number, day in enumerate(days)
        if not any(window.covers(day) for window in loaded)
    }


def first_incomplete_day_start(warehouse: Warehouse, days: TimeSlices) -> datetime:
    """Return the start of the first day that is incomplete in any landing table or ends after the watermark."""
    watermark = read_watermark(warehouse) or days.window.start
    missing = set().union(
        *(_missing_days(warehouse.table(name), days) for name in LANDING_TABLES)
    )
    return next(
        (
            day.start
            for number, day in enumerate(days)
            if day.end > watermark or number in missing
        ),
        days.window.end,
    )


def _exclude_landed_rows(
    df: DataFrame, table: Table, missing: dict[int, TimeWindow]
) -> DataFrame:
    """Exclude each day's rows that were already landed by a partially overlapping window."""
    folders, landed_dfs = table.folders_by_label(), []
    for label, windows in get_recorded_windows(table).items():
        if numbers := [
            number for number, day in missing.items() if any(map(day.overlaps, windows))
        ]:
            landed_dfs.append(
                table.read_folders([folders[label]]).select(
                    explode(lit(numbers)).alias("slice_no"), "*"
                )
            )
    return df.subtract(union_all(landed_dfs)) if landed_dfs else df


def land_days(raw: RawTables, warehouse: Warehouse, days: TimeSlices) -> None:
    """Append each table's missing days, labelled by day, scanning the sources once for all days."""

    def append_missing_days(name: str, sliced_df: DataFrame) -> None:
        table = warehouse.table(name)
        if missing := _missing_days(table, days):
            new_df = _exclude_landed_rows(
                sliced_df.filter(col("slice_no").isin(*missing)), table, missing
            )
            targets = {
                number: (name, _day_label(day)) for number, day in missing.items()
            }
            staged_writes = warehouse.stage_routed(
                new_df.select("*", _window_day(days, "slice_no")),
                col("slice_no"),
                targets,
            )
            publish_all(
                record_windows(staged, missing[number])
                for number, staged in staged_writes.items()
            )

    def land_orders_and_customers() -> None:
        checkpointed_orders = checkpointed(orders)
        append_missing_days("lz.salesorder", checkpointed_orders)
        append_missing_days(
            "lz.customer",
            extracts.customers_by_slice(raw.customers, checkpointed_orders),
        )

    orders, items = extracts.changed_pairs_by_slice(raw.orders, raw.items, days)
    steps = {
        "parents": land_orders_and_customers,
        "items": partial(append_missing_days, "lz.salesorderitem", items),
    }
    run_concurrently(warehouse.spark, steps)


def _read_landed_rows(warehouse: Warehouse, name: str, window: TimeWindow) -> DataFrame:
    table = warehouse.table(name)
    in_window = (col("window_day") >= window.start.date()) & (
        col("window_day") < window.end.date()
    )
    return table.read(extend_schema(table.schema, window_day=DateType())).filter(
        in_window
    )


def landing_catch_up(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = CATCH_UP_RUN.date(),
    days_per_scan: int = 31,
) -> DataFrame:
    """Backfill from the earliest last-loaded date up to ``run_date``; return row counts per day and table.

    Load dates come from the audit table in ``source_dir`` if present, otherwise from the warehouse. Days
    are landed in order, in batches of ``days_per_scan``, and the watermark advances once all tables in a
    batch are complete. A restart resumes at the first incomplete day. Data already loaded by any landing
    job is skipped; rows from a multi-day window are counted under its last day.
    """
    raw = read_raw(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    prior_audit = find_input(spark, source_dir, "load_audit")
    first_day = (
        _warehouse_backfill_start(warehouse)
        if prior_audit is None
        else first_backfill_day(prior_audit)
    )
    days = TimeWindow(
        first_day, max(first_day, to_utc_datetime(run_date).date())
    ).sliced(MINUTES_PER_DAY)
    pending_window = TimeWindow(
        first_incomplete_day_start(warehouse, days), days.window.end
    )
    for scan_window in pending_window.sliced(days_per_scan * MINUTES_PER_DAY):
        land_days(raw, warehouse, scan_window.sliced(MINUTES_PER_DAY))
        landed = {
            name.removeprefix("lz."): _read_landed_rows(warehouse, name, scan_window)
            for name in LANDING_TABLES
        }
        new_watermark = max(
            scan_window.end, read_watermark(warehouse) or scan_window.end
        )
        record_loads(
            warehouse,
            new_watermark,
            collect_check_results(build_baseline_report(landed), "lz"),
            prior_audit,
        )
        write_watermark(warehouse, new_watermark)

    landed_days = {
        name: _read_landed_rows(warehouse, name, days.window).select("window_day")
        for name in LANDING_TABLES
    }
    counts = union_tagged(landed_days, "table_name").withColumn("n_rows", lit(1))
    table_name = explode(lit(list(LANDING_TABLES))).alias("table_name")
    return with_zero_counts(
        counts, spark.range(len(days)).select(_window_day(days, "id"), table_name)
    )
