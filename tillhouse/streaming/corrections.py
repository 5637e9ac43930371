"""Streaming jobs in which a new record version retracts the contribution of the previous one.

A reassigned item must be removed from its old order, and a product that changes its SKU releases the old one.
These jobs store the current versions in a table, look up the versions that each batch replaced, and update
only the rows affected by the old and new versions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from tillhouse import schemas
from tillhouse.functions.money import sum_decimal
from tillhouse.functions.text import UNWANTED_CHARS_PATTERN
from tillhouse.operators.dedupe import newest_first
from tillhouse.plans.cleansing import (
    deduplicate_products,
    product_record_order,
    extract_product_records,
)
from tillhouse.sources.tables import Warehouse
from tillhouse.streaming.runner import read_stream, run_until_caught_up
from tillhouse.streaming.sinks import UpsertTable

ITEM_VERSION = schemas.build_schema(
    item_id=schemas.LONG,
    order_id=schemas.LONG,
    line_total=schemas.LINE_AMOUNT,
    modified_at=schemas.TIMESTAMP,
)

# ``modified_at`` comes from the order's current header and is null until a header arrives.
ORDER_TOTALS = schemas.build_schema(
    order_id=schemas.LONG,
    order_total=schemas.PRICE,
    modified_at=schemas.TIMESTAMP,
    n_items=schemas.LONG,
    items_total=schemas.TOTAL_AMOUNT,
)


def stream_product_dimension(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pattern: str = UNWANTED_CHARS_PATTERN,
    batch_files: int | None = None,
) -> DataFrame:
    """Maintain the product dimension from the item stream, allowing SKUs to be reassigned between product ids.

    Each id's top-ranked record remains a candidate for its SKU even while that SKU is assigned to another id,
    so the assignment can revert later.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    records = extract_product_records(
        read_stream(spark, source_dir, "raw_salesorderitem", batch_files), pattern
    )
    candidates = UpsertTable(
        warehouse, "stream.product_claims", records.schema, "product_id"
    )
    products = UpsertTable(
        warehouse,
        "stream.product",
        schemas.PRODUCT,
        "product_sku",
        isnotnull("product_id"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_candidates = candidates.merge_versions(
            batch_df, product_record_order(), batch_id
        )
        old_candidates = candidates.look_up(
            "product_id", new_candidates, before=batch_id
        )
        affected_skus = old_candidates.select("product_sku").union(
            new_candidates.select("product_sku")
        )
        deduplicated = deduplicate_products(
            candidates.look_up("product_sku", affected_skus), "product_sku"
        )
        sku_assignments = affected_skus.distinct().join(
            deduplicated, "product_sku", "left"
        )
        products.merge(sku_assignments.select(*schemas.PRODUCT.names), batch_id)

    run_until_caught_up(records, warehouse, "product_dimension", process_batch)
    return products.read()


def _compute_order_deltas(items: DataFrame, sign: int) -> DataFrame:
    return items.select(
        "order_id",
        lit(sign).alias("n_items"),
        (sign * col("line_total")).alias("items_total"),
    )


def stream_order_totals(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    batch_files: int | None = None,
) -> DataFrame:
    """Combine the order and item streams into current totals per order. Either stream may lag behind the other.

    When an item is updated or reassigned, its old version is subtracted from the order it belonged to and its
    new version is added to its current order.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    current_items = UpsertTable(
        warehouse, "stream.order_totals_items", ITEM_VERSION, "item_id"
    )
    has_header_or_items = isnotnull("modified_at") | (col("n_items") > 0)
    orders = UpsertTable(
        warehouse, "stream.order_totals", ORDER_TOTALS, "order_id", has_header_or_items
    )
    items = read_stream(spark, source_dir, "raw_salesorderitem", batch_files).select(
        *ITEM_VERSION.names
    )
    headers = read_stream(spark, source_dir, "raw_salesorder", batch_files).select(
        col("id").alias("order_id"), "order_total", "modified_at"
    )
    latest_first = struct(-unix_micros("modified_at"), "order_total")
    agg_exprs = [
        min_by("order_total", when(isnotnull("modified_at"), latest_first)).alias(
            "order_total"
        ),
        F.max("modified_at").alias("modified_at"),
        coalesce(F.sum("n_items"), lit(0)).alias("n_items"),
        sum_decimal("items_total").alias("items_total"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_item = isnotnull("item_id")
        incoming_items = batch_df.filter(is_item).select(*items.columns)
        new_items = current_items.merge_versions(
            incoming_items, [newest_first()], batch_id
        )
        old_items = current_items.look_up("item_id", new_items, before=batch_id)
        new_headers = batch_df.filter(~is_item).select(*headers.columns)
        orders.merge_totals(
            [
                new_headers,
                _compute_order_deltas(old_items, -1),
                _compute_order_deltas(new_items, 1),
            ],
            agg_exprs,
            batch_id,
        )

    versions = items.dropna().unionByName(headers.dropna(), allowMissingColumns=True)
    run_until_caught_up(versions, warehouse, "order_totals", process_batch)
    return orders.read().drop("modified_at")
