"""Load a table's changes into the landing zone in slices: by change time, id range or page.

Each job loads order items unless ``table`` is ``salesorder`` or ``customer``.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_distinct,
    isnotnull,
    least,
    lit,
)

from tillhouse.operators.frames import with_zero_counts
from tillhouse.operators.ranges import IdSlices, TimeSlices, TimeWindow, slice_width
from tillhouse.operators.ranking import number_rows
from tillhouse.plans import extracts
from tillhouse.plans.landed import (
    get_recorded_windows,
    record_windows,
    write_landing_table,
    with_window_day,
)
from tillhouse.plans.landing import RawTableName, read_changes
from tillhouse.schemas import ID_COLUMN
from tillhouse.settings import (
    INITIAL_HIGH_WATER_MARK,
    FIRST_RUN,
    ID_SLICES,
    MIN_ID_SPAN,
    PAGE_ROWS,
    SLICE_MINUTES,
)
from tillhouse.sources.inputs import read_customers, read_items, read_orders
from tillhouse.sources.storage import checkpointed
from tillhouse.sources.tables import Table, Warehouse, publish_all

log = logging.getLogger(__name__)


def _resolve_size(size: int | None, count: int | None, default: int) -> int | None:
    return default if size is None and count is None else size


def _read_changes_by_slice(
    spark: SparkSession, source_dir: str, table: RawTableName, slices: TimeSlices
) -> DataFrame:
    orders = read_orders(spark, source_dir)
    items = read_items(spark, source_dir)
    if table == "customer":
        customer_ids = extracts.changed_orders_by_slice(orders, items, slices).select(
            "slice_no", "customer_id"
        )
        return extracts.customers_by_slice(
            read_customers(spark, source_dir), checkpointed(customer_ids)
        )
    extractors = {
        "salesorder": extracts.changed_orders_by_slice,
        "salesorderitem": extracts.changed_items_by_slice,
    }
    return extractors[table](orders, items, slices)


def _require_same_slicing(landing_table: Table, slices: TimeSlices) -> None:
    """Raise unless every recorded window matches its slice in ``slices``, as required to replace a single slice."""
    expected = {f"slice-{slice_no}": [window] for slice_no, window in enumerate(slices)}
    for label, windows in get_recorded_windows(landing_table).items():
        if windows and windows != expected.get(label):
            start, end = windows[0].start, windows[-1].end
            raise ValueError(
                f"{landing_table.path} holds {start} to {end}, which is no slice of this window; land it whole"
            )


def landing_time_slices(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    table: RawTableName = "salesorderitem",
    start: datetime = INITIAL_HIGH_WATER_MARK,
    end: datetime = FIRST_RUN,
    slice_minutes: int | None = None,
    slice_count: int | None = None,
    retry_slice: int | None = None,
) -> DataFrame:
    """Load changed rows in time slices of six hours each, unless a slice length or count is given.

    All slices are read in one scan and stored separately, so ``retry_slice`` can reload one without
    affecting the others. A retry is rejected if its window or slice boundaries differ from the stored ones.
    An item appears in every slice in which it or its order changed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table_name = f"lz.{table}"
    landing_table = warehouse.table(table_name)
    slices = TimeWindow(start, end).sliced(
        _resolve_size(slice_minutes, slice_count, SLICE_MINUTES), slice_count
    )
    if retry_slice is None:
        sliced_df = _read_changes_by_slice(spark, source_dir, table, slices)
        truncate_write = landing_table.stage_empty()
        targets = {
            slice_no: (table_name, f"slice-{slice_no}")
            for slice_no in range(len(slices))
        }
        staged_writes = warehouse.stage_routed(
            with_window_day(sliced_df, slices.window), col("slice_no"), targets
        )
        # The truncating write has the lowest sequence number, so it only discards data from earlier runs.
        publish_all(
            [
                truncate_write,
                *(
                    record_windows(write, slices[slice_no])
                    for slice_no, write in staged_writes.items()
                ),
            ]
        )
    else:
        _require_same_slicing(landing_table, slices)
        changes = read_changes(spark, source_dir, table, slices[retry_slice])
        sliced_df = changes.select(lit(retry_slice).alias("slice_no"), "*")
        write = landing_table.stage(
            with_window_day(sliced_df, slices.window), f"slice-{retry_slice}"
        )
        record_windows(write, slices[retry_slice]).publish()
    return (
        landing_table.read(sliced_df.schema)
        .filter(isnotnull("slice_no"))
        .select(
            "slice_no",
            slices.start_of(col("slice_no")).alias("slice_start"),
            slices.start_of(col("slice_no") + 1).alias("slice_end"),
            *landing_table.schema.names,
        )
    )


def landing_id_slices(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    table: RawTableName = "salesorderitem",
    start: datetime = INITIAL_HIGH_WATER_MARK,
    end: datetime = FIRST_RUN,
    slice_count: int | None = None,
    slice_ids: int | None = None,
    min_span: int = MIN_ID_SPAN,
) -> DataFrame:
    """Load changed rows in equal-width id ranges, four unless a slice count or width is given.

    Returns each range with its row and distinct id counts. When slicing by count, a span of up to ``min_span``
    ids is not split. Rows with a null id are excluded, and the load is skipped if there are no ranges.
    """
    key = ID_COLUMN[table]
    window = TimeWindow(start, end)
    changes = checkpointed(
        read_changes(spark, source_dir, table, window).filter(isnotnull(key))
    )
    min_id, max_id = changes.agg(F.min(key), F.max(key)).first()
    slices = IdSlices.covering(
        min_id,
        max_id,
        slice_ids,
        _resolve_size(slice_count, slice_ids, ID_SLICES),
        min_span,
    )
    sliced_df = changes.withColumn("slice_no", slices.number_of(key))
    if slices:
        sliced_df = write_landing_table(
            Warehouse(spark, warehouse_dir).table(f"lz.{table}"),
            sliced_df,
            window,
            partition_by="slice_no",
        )
    else:
        log.info(
            "%s has no changes between %s and %s; the load is skipped",
            table,
            start,
            end,
        )
    counts = sliced_df.groupBy("slice_no").agg(
        F.count("*").alias("n_rows"), count_distinct(key).alias("n_ids")
    )
    slice_numbers = spark.range(len(slices)).select(
        col("id").cast("int").alias("slice_no")
    )
    return with_zero_counts(counts, slice_numbers).select(
        "slice_no",
        slices.start_of(col("slice_no")).alias("start_id"),
        slices.start_of(col("slice_no") + 1).alias("end_id"),
        "n_rows",
        "n_ids",
    )


def paginate(
    df: DataFrame, page_rows: int | None = None, page_count: int | None = None
) -> DataFrame:
    """Sort by all columns and prepend ``row_no``, ``page_no`` and ``page_rows``.

    Page ``p`` holds what ``LIMIT size OFFSET p * size`` would return, but the table is sorted once
    instead of once per page.
    """
    numbered_df, total_rows = number_rows(df, df.columns, "row_no")
    page_size = slice_width(
        total_rows, _resolve_size(page_rows, page_count, PAGE_ROWS), page_count
    )
    page_no = call_function("div", col("row_no") - 1, lit(page_size))
    rows_on_page = least(lit(page_size), total_rows - page_no * page_size).cast("int")
    return numbered_df.select(
        "row_no", page_no.alias("page_no"), rows_on_page.alias("page_rows"), *df.columns
    )


def landing_pages(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    table: RawTableName = "salesorderitem",
    start: datetime = INITIAL_HIGH_WATER_MARK,
    end: datetime = FIRST_RUN,
    page_rows: int | None = None,
    page_count: int | None = None,
) -> DataFrame:
    """Load changed rows with global row numbers, in pages of 1000 unless a page size or count is given."""
    pages = paginate(
        read_changes(spark, source_dir, table, TimeWindow(start, end)),
        page_rows,
        page_count,
    )
    return write_landing_table(
        Warehouse(spark, warehouse_dir).table(f"lz.{table}"),
        pages,
        TimeWindow(start, end),
    )
