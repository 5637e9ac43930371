"""Streaming ingestion of source data: export files, item versions and order versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, count_if, lit, when

from tillhouse import schemas
from tillhouse.functions.conditions import any_of, is_true
from tillhouse.functions.dates import floor_to_minutes
from tillhouse.functions.money import sum_decimal
from tillhouse.operators.dedupe import newest_first
from tillhouse.operators.joins import skew_join, prefilter_by_keys
from tillhouse.plans.cleansing import item_defects, usable_items
from tillhouse.plans.mart import select_customer_columns
from tillhouse.settings import SLICE_MINUTES
from tillhouse.sources.exports import (
    HEADER,
    INVALID,
    VALID,
    number_lines,
    parse_lines,
    read_text_blocks,
)
from tillhouse.sources.inputs import read_input
from tillhouse.sources.storage import exists
from tillhouse.sources.tables import Warehouse
from tillhouse.streaming.runner import (
    build_file_stream_reader,
    read_stream,
    run_until_caught_up,
)
from tillhouse.streaming.sinks import AppendOnlyTable, UpsertTable, batch_label

# Target table for export lines, by parse outcome.
LINE_TABLES = {
    VALID: "stream.export_items",
    INVALID: "stream.export_quarantine",
    HEADER: "stream.export_headers",
}

LEDGER = schemas.build_schema(
    file_name=schemas.STRING,
    n_lines=schemas.LONG,
    n_valid=schemas.LONG,
    n_invalid=schemas.LONG,
    total_amount=schemas.TOTAL_AMOUNT,
    max_modified_at=schemas.TIMESTAMP,
)

ORDER_VERSION = schemas.build_schema(
    id=schemas.LONG,
    customer_id=schemas.LONG,
    modified_at=schemas.TIMESTAMP,
    order_total=schemas.PRICE,
)
ENRICHED_ORDER = schemas.extend_schema(
    ORDER_VERSION,
    known_customer=schemas.BOOLEAN,
    customer_name=schemas.STRING,
    customer_gender=schemas.STRING,
    customer_email=schemas.STRING,
)


def _build_ledger_entries(lines: DataFrame, outcome: str) -> DataFrame:
    return lines.select(
        "file_name",
        lit(1).alias("n_lines"),
        lit(int(outcome == VALID)).alias("n_valid"),
        lit(int(outcome == INVALID)).alias("n_invalid"),
        col("line_total").alias("total_amount"),
        col("modified_at").alias("max_modified_at"),
    )


def stream_export_ingest(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    batch_files: int | None = None,
) -> DataFrame:
    """Ingest item exports as they arrive: append valid lines, quarantine invalid ones and update a per-file ledger.

    Exports are read as CSV files from the ``salesorderitem_csv`` folder, or as numbered lines from the input
    of the same name.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    csv_dir = f"{source_dir}/salesorderitem_csv"
    if exists(spark, csv_dir):
        exports = read_text_blocks(
            build_file_stream_reader(spark, batch_files), csv_dir
        )
    else:
        exports = read_stream(spark, source_dir, "salesorderitem_csv", batch_files)
    ledger = UpsertTable(warehouse, "stream.export_ledger", LEDGER, "file_name")
    agg_exprs = [
        *[F.sum(name).alias(name) for name in ("n_lines", "n_valid", "n_invalid")],
        sum_decimal("total_amount").alias("total_amount"),
        F.max("max_modified_at").alias("max_modified_at"),
    ]
    # Store the parsed fields for valid lines and the raw text for all others.
    is_valid = col("outcome") == VALID
    output_cols = {name: when(is_valid, col(name)) for name in schemas.RAW_ITEM.names}
    output_cols["line"] = when(~is_valid, col("line"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        numbered = batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
        lines = parse_lines(numbered, schemas.RAW_ITEM).withColumns(output_cols)
        route = array_position(lit(list(LINE_TABLES)), col("outcome"))
        targets = {
            route_id: (name, batch_label(batch_id))
            for route_id, name in enumerate(LINE_TABLES.values(), 1)
        }
        published_dfs = [
            staged.publish()
            for staged in warehouse.stage_routed(lines, route, targets).values()
        ]
        ledger.merge_totals(
            list(map(_build_ledger_entries, published_dfs, LINE_TABLES)),
            agg_exprs,
            batch_id,
        )

    run_until_caught_up(exports, warehouse, "export_ingest", process_batch)
    return ledger.read()


def stream_item_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    batch_files: int | None = None,
) -> DataFrame:
    """Upsert the latest valid version of each item, even when versions arrive out of order.

    This uses the same rules as the batch load, so both produce the same result.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    items = UpsertTable(warehouse, "stream.salesorderitem", schemas.ITEM, "item_id")
    versions = usable_items(
        read_stream(spark, source_dir, "raw_salesorderitem", batch_files)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        items.merge_versions(batch_df, [newest_first()], batch_id)

    run_until_caught_up(versions, warehouse, "item_upsert", process_batch)
    return items.read()


def stream_quality_windows(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    window_minutes: int = SLICE_MINUTES,
    batch_files: int | None = None,
) -> DataFrame:
    """Count incoming item rows and their defects per tumbling window of ``modified_at``.

    Rows with a null timestamp form their own group. The state is one row per window, so it grows with the
    time span covered rather than with data volume.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    defects = item_defects()
    counts = (
        read_stream(spark, source_dir, "raw_salesorderitem", batch_files)
        .groupBy(floor_to_minutes("modified_at", window_minutes).alias("window_start"))
        .agg(
            count("*").alias("n_rows"),
            count_if(defects["null_value"]).alias("n_null"),
            count_if(defects["negative_value"]).alias("n_negative"),
            count_if(defects["time_order"]).alias("n_time_order"),
            count_if(~is_true(any_of(defects.values()))).alias("n_valid"),
        )
    )
    windows = UpsertTable(
        warehouse, "stream.quality_windows", counts.schema, "window_start"
    )
    run_until_caught_up(counts, warehouse, "quality_windows", windows.merge)
    return windows.read()


def stream_order_enrichment(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    batch_files: int | None = None,
) -> DataFrame:
    """Append each distinct order version once, enriched with stored customer details. Unknown customers are flagged."""
    warehouse = Warehouse(spark, warehouse_dir)
    sink = AppendOnlyTable(warehouse, "stream.enriched_orders", ENRICHED_ORDER, "id")
    customers = select_customer_columns(
        read_input(spark, source_dir, "stored_customer")
    )
    customers = customers.withColumn("known_customer", lit(True))
    versions = (
        read_stream(spark, source_dir, "raw_salesorder", batch_files)
        .select(*ORDER_VERSION.names)
        .dropna()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_customers = prefilter_by_keys(
            customers, "customer_id", batch_df, "customer_id"
        )
        enriched = skew_join(
            sink.unseen(batch_df, batch_id),
            "customer_id",
            batch_customers,
            "customer_id",
            "left",
        )
        sink.append(
            enriched.fillna({"known_customer": False}).select(*ENRICHED_ORDER.names),
            batch_id,
        )

    run_until_caught_up(versions, warehouse, "order_enrichment", process_batch)
    return sink.table.read()
