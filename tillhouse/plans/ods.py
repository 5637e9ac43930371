"""Load the cleansed (ODS) layer: typed, deduplicated tables with referential integrity."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, trim, when

from tillhouse.functions.money import sum_decimal
from tillhouse.functions.text import UNWANTED_CHARS_PATTERN, truncate
from tillhouse.operators.frames import union_tagged, with_columns_no_pushdown
from tillhouse.operators.joins import skew_join
from tillhouse.plans import cleansing
from tillhouse.plans.audit import record_loads
from tillhouse.plans.cleansing import CleansedTables
from tillhouse.quality.rules import enforce_constraints
from tillhouse.schemas import AMOUNT_COLUMN, ID_COLUMN, MAX_LENGTH, TOTAL_AMOUNT
from tillhouse.settings import FIRST_RUN
from tillhouse.sources.inputs import (
    RawTables,
    locate_layer,
    read_customers,
    read_items,
    read_orders,
    read_raw,
)
from tillhouse.sources.tables import StagedWrite, Warehouse, publish_all


def read_cleansed(warehouse: Warehouse) -> CleansedTables:
    """Read the published tables of the cleansed layer."""
    return CleansedTables(
        *(warehouse.table(f"ods.{name}").read() for name in ID_COLUMN)
    )


def find_cleansed(spark: SparkSession, source_dir: str) -> CleansedTables | None:
    """Return the tables in ``source_dir`` if it is a warehouse's complete cleansed layer, otherwise ``None``."""
    warehouse, layer = locate_layer(spark, source_dir) or (None, None)
    if layer == "ods" and all(
        warehouse.table(f"ods.{name}").exists() for name in ID_COLUMN
    ):
        return read_cleansed(warehouse)
    return None


def read_or_cleanse_input(spark: SparkSession, source_dir: str) -> CleansedTables:
    """Read the tables in ``source_dir``, cleansing them unless it is already a cleansed layer."""
    return find_cleansed(spark, source_dir) or cleansing.cleanse(
        read_raw(spark, source_dir)
    )


def stage_without_orphans(
    cleansed: CleansedTables, warehouse: Warehouse
) -> dict[str, StagedWrite]:
    """Stage the order and item tables, routing orphaned rows to the ``orphans`` tables.

    Orders are processed first, because removing an order also orphans its items.
    """
    is_orphan = isnotnull("missing")
    orders = cleansing.mark_orphan_orders(cleansed.orders, cleansed.customers)
    staged_writes = warehouse.stage_with_rejects(
        orders, is_orphan, "ods.salesorder", "orphans.salesorder"
    )
    items = cleansing.mark_orphan_items(
        cleansed.items, staged_writes["ods.salesorder"].rows, cleansed.products
    )
    return staged_writes | warehouse.stage_with_rejects(
        items, is_orphan, "ods.salesorderitem", "orphans.salesorderitem"
    )


def load_cleansed(
    raw: RawTables,
    warehouse: Warehouse,
    run_time: datetime,
    pattern: str = UNWANTED_CHARS_PATTERN,
) -> CleansedTables:
    """Overwrite, audit and return the four cleansed tables.

    Constraints are validated on the staged files before any table is published, so a failure
    leaves the previous load in place.
    """
    cleansed = cleansing.cleanse(raw, pattern)
    staged_writes = warehouse.stage_all(
        {"ods.customer": cleansed.customers, "ods.product": cleansed.products}
    )
    cleansed = cleansed._replace(
        customers=staged_writes["ods.customer"].rows,
        products=staged_writes["ods.product"].rows,
    )
    staged_writes |= stage_without_orphans(cleansed, warehouse)
    check_results = enforce_constraints(
        {name: staged_writes[f"ods.{name}"].rows for name in ID_COLUMN}, "ods"
    )
    publish_all(staged_writes.values())
    record_loads(warehouse, run_time, check_results)
    return read_cleansed(warehouse)


def _build_reconciliation_summary(
    warehouse: Warehouse, name: str, raw_df: DataFrame
) -> DataFrame:
    """Return one row reconciling a table's raw and loaded counts. Only orders and items have orphans and amounts."""
    amount_column = AMOUNT_COLUMN.get(name)
    tables = {"raw": raw_df, "loaded": warehouse.table(f"ods.{name}").read()}
    if amount_column:
        tables["orphan"] = warehouse.table(f"orphans.{name}").read()
    tagged_df = union_tagged(
        {
            role: df.select(amount_column or ID_COLUMN[name])
            for role, df in tables.items()
        },
        "role",
    )
    role = col("role")
    total = (
        sum_decimal(when(role == "loaded", col(amount_column)))
        if amount_column
        else lit(None).cast(TOTAL_AMOUNT)
    )
    return tagged_df.agg(
        count_if(role == "raw").alias("n_raw"),
        count_if(role != "raw").alias("n_cleansed"),
        count_if(role == "orphan").alias("n_orphans"),
        count_if(role == "loaded").alias("n_loaded"),
        total.alias("total_amount"),
    )


def ods_job(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pattern: str = UNWANTED_CHARS_PATTERN,
    run_time: datetime = FIRST_RUN,
) -> DataFrame:
    """Cleanse the landing tables in ``source_dir`` into the warehouse and return a reconciliation summary.

    ``pattern`` is a regular expression matching the characters to remove from text columns.
    """
    raw = read_raw(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_cleansed(raw, warehouse, run_time, pattern)
    sources = {**raw.by_name(), "product": raw.items}
    return union_tagged(
        {
            f"ods.{name}": _build_reconciliation_summary(warehouse, name, sources[name])
            for name in ID_COLUMN
        },
        "table_name",
    )


def ods_customer(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pattern: str = UNWANTED_CHARS_PATTERN,
) -> DataFrame:
    """Overwrite the customer table with cleansed, validated rows, deduplicated by id."""
    customers = cleansing.cleanse_customers(read_customers(spark, source_dir), pattern)
    return Warehouse(spark, warehouse_dir).table("ods.customer").replace(customers)


def ods_product(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pattern: str = UNWANTED_CHARS_PATTERN,
) -> DataFrame:
    """Overwrite the product table with products derived from raw order items, deduplicated by id and by SKU."""
    products = cleansing.derive_products(read_items(spark, source_dir), pattern)
    return Warehouse(spark, warehouse_dir).table("ods.product").replace(products)


def ods_salesorder(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pattern: str = UNWANTED_CHARS_PATTERN,
) -> DataFrame:
    """Overwrite the cleansed order table with the latest valid version per id and per order number."""
    orders = cleansing.cleanse_orders(read_orders(spark, source_dir), pattern)
    return Warehouse(spark, warehouse_dir).table("ods.salesorder").replace(orders)


def ods_salesorderitem(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the cleansed item table with the latest valid version of each item."""
    items = cleansing.cleanse_items(read_items(spark, source_dir))
    return Warehouse(spark, warehouse_dir).table("ods.salesorderitem").replace(items)


def ods_orphan_purge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the cleansed orders and items without orphans, and return each orphan's id and missing parent."""
    staged_writes = stage_without_orphans(
        read_or_cleanse_input(spark, source_dir), Warehouse(spark, warehouse_dir)
    )
    publish_all(staged_writes.values())
    orphans = {
        name: staged_writes[f"orphans.{name}"].rows.select(
            col(ID_COLUMN[name]).alias("row_id"), "missing"
        )
        for name in ("salesorder", "salesorderitem")
    }
    return union_tagged(orphans, "table_name")


def ods_rejected_rows(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pattern: str = UNWANTED_CHARS_PATTERN,
) -> DataFrame:
    """Quarantine the raw rows that cleansing rejects, and count them by table, id and rejection reason."""
    raw = read_raw(spark, source_dir)
    clean_text = partial(cleansing.stored_text, pattern=pattern)
    staged_writes = Warehouse(spark, warehouse_dir).stage_all(
        {
            "quarantine.customer": cleansing.get_rejected_rows(
                raw.customers, cleansing.customer_defects(clean_text)
            ),
            "quarantine.salesorder": cleansing.get_rejected_rows(
                raw.orders, cleansing.order_defects(clean_text)
            ),
            "quarantine.salesorderitem": cleansing.get_rejected_rows(
                raw.items, cleansing.item_defects()
            ),
        }
    )
    reasons = {
        name: staged_writes[f"quarantine.{name}"]
        .publish()
        .select(col(ID_COLUMN[name]).alias("row_id"), "reason")
        for name in raw.by_name()
    }
    by_reason = union_tagged(reasons, "table_name").groupBy(
        "table_name", "row_id", "reason"
    )
    return by_reason.agg(count("*").alias("n_rows"))


def items_by_sku(
    spark: SparkSession, source_dir: str, *, pattern: str = UNWANTED_CHARS_PATTERN
) -> DataFrame:
    """Join raw item rows to products on SKU.

    This recovers items whose SKU belongs to another product id after deduplication; they are flagged as ``remapped``.
    """
    items = read_items(spark, source_dir)
    products = cleansing.derive_products(items, pattern).select(
        "product_id", "product_sku"
    )
    item_skus = items.select(
        "item_id",
        "order_id",
        "modified_at",
        col("product_id").alias("source_product_id"),
        "product_sku",
    )
    item_skus = with_columns_no_pushdown(
        item_skus, {"product_sku": cleansing.stored_text("product_sku", pattern)}
    )
    is_remapped = ~col("source_product_id").eqNullSafe(col("product_id"))
    return skew_join(item_skus, "product_sku", products, "product_sku").select(
        *item_skus.drop("product_sku").columns,
        "product_id",
        "product_sku",
        is_remapped.alias("remapped"),
    )


def customer_min_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate each customer's records into one by taking the minimum of every column.

    Text is only trimmed, and emails must be valid without cleaning. The result can combine values from
    different records, so one record's missing gender or billing address is filled from another.
    """
    trimmed_columns = {
        name: trim(name) for name in cleansing.CUSTOMER_TEXT if name != "email"
    }
    customers = read_customers(spark, source_dir).withColumns(trimmed_columns)
    valid_df = cleansing.drop_invalid_rows(
        customers, cleansing.customer_defects(), tolerate=("blank_text",)
    )
    min_exprs = [
        truncate(F.min(name), MAX_LENGTH.get(name)).alias(name)
        for name in cleansing.CUSTOMER_TEXT
    ]
    return (
        cleansing.normalise_gender_and_email(valid_df)
        .groupBy("id")
        .agg(*min_exprs, count("*").alias("n_records"))
    )
