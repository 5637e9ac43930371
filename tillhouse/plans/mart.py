"""Denormalise items, orders, customers and products into the wide order-item mart."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from tillhouse.functions.text import LENIENT_EMAIL_PATTERN, truncate, full_name, matches
from tillhouse.operators.joins import skew_join
from tillhouse.plans.audit import record_loads
from tillhouse.plans.cleansing import PRODUCT_TEXT, CleansedTables
from tillhouse.plans.ods import read_or_cleanse_input
from tillhouse.quality.rules import (
    ROW_COUNT,
    collect_check_results,
    enforce_constraints,
    build_baseline_report,
)
from tillhouse.schemas import MART, MART_KEY, MART_SORT_COLUMNS, MART_TABLE, MAX_LENGTH
from tillhouse.settings import FIRST_RUN
from tillhouse.sources.inputs import RawTables, read_raw
from tillhouse.sources.tables import Warehouse

log = logging.getLogger(__name__)


def select_customer_columns(customers: DataFrame) -> DataFrame:
    """Select customer columns and map them to the mart schema."""
    return customers.select(
        col("id").alias("customer_id"),
        full_name("first_name", "last_name").alias("customer_name"),
        col("gender").alias("customer_gender"),
        col("email").alias("customer_email"),
    )


def select_order_columns(orders: DataFrame) -> DataFrame:
    """Select order columns and map them to the mart schema."""
    return orders.select(
        col("id").alias("order_id"),
        "order_number",
        col("created_at").alias("order_created_at"),
        col("order_total").cast("double"),
        "total_qty_ordered",
        "customer_id",
    )


def select_item_columns(items: DataFrame) -> DataFrame:
    """Select item columns and map them to the mart schema. Raw items retain their own product SKU and name."""
    return items.select(
        "item_id",
        "order_id",
        "product_id",
        *[name for name in PRODUCT_TEXT if name in items.columns],
        col("price").cast("double").alias("item_price"),
        col("qty_ordered").alias("item_qty_order"),
        col("line_total").cast("double").alias("item_unit_total"),
    )


def _join_orders_and_customers(
    items: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    # Join customers to orders first so the larger items table is shuffled only once for both.
    orders_with_customers = skew_join(orders, "customer_id", customers, "customer_id")
    return skew_join(items, "order_id", orders_with_customers, "order_id").select(
        *MART.names
    )


def _trim_and_truncate_strings(df: DataFrame) -> DataFrame:
    # Truncating a cleansed string to its maximum length can leave a trailing space.
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {name: truncate(trim(name), MAX_LENGTH.get(name)) for name in string_columns}
    )


def flatten(cleansed: CleansedTables) -> DataFrame:
    """Return one mart row per item whose order, customer and product all exist.

    Each cleansed table has one row per key, so the joins cannot duplicate an item.
    """
    items_with_products = skew_join(
        select_item_columns(cleansed.items),
        "product_id",
        _trim_and_truncate_strings(cleansed.products),
        "product_id",
    )
    orders = select_order_columns(cleansed.orders)
    customers = select_customer_columns(cleansed.customers)
    return _join_orders_and_customers(
        items_with_products,
        _trim_and_truncate_strings(orders),
        _trim_and_truncate_strings(customers),
    )


def flatten_unchecked(raw: RawTables) -> DataFrame:
    """Join raw items, orders and customers into mart rows. Duplicate join keys cause fan-out."""
    return _join_orders_and_customers(
        select_item_columns(raw.items),
        select_order_columns(raw.orders),
        select_customer_columns(raw.customers),
    )


def load_mart(
    cleansed: CleansedTables, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Overwrite, audit and return the mart. It is published only if its constraint checks pass."""
    staged_write = warehouse.table(MART_TABLE).stage_hashed(
        flatten(cleansed), MART_KEY, order=MART_SORT_COLUMNS
    )
    check_results = enforce_constraints(
        {"sales_order_item_flat": staged_write.rows}, "dm"
    )
    mart = staged_write.publish()
    record_loads(warehouse, run_time, check_results)
    return mart


def mart_job(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime = FIRST_RUN
) -> DataFrame:
    """Build the warehouse's mart from the cleansed layer at ``source_dir``, then validate and audit it.

    If ``source_dir`` contains raw tables instead, they are cleansed first.
    """
    return load_mart(
        read_or_cleanse_input(spark, source_dir),
        Warehouse(spark, warehouse_dir),
        run_time,
    )


def simple_warehouse_job(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime = FIRST_RUN
) -> DataFrame:
    """Run a lenient load that drops only clearly invalid rows and denormalises the rest as is.

    Rows are not cleansed or deduplicated, so the tables are written to a separate ``simple`` layer.
    Each filtered table's row count is logged and audited.
    """
    raw = read_raw(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    staged_writes = warehouse.stage_all(
        {
            "simple.customer": raw.customers.filter(
                matches("email", LENIENT_EMAIL_PATTERN)
            ),
            "simple.salesorder": raw.orders.dropna(
                subset=["order_total", "total_qty_ordered"]
            ),
            "simple.salesorderitem": raw.items.dropna(subset=["price", "qty_ordered"]),
        }
    )
    filtered_tables = RawTables(
        *(staged_write.publish() for staged_write in staged_writes.values())
    )
    check_results = collect_check_results(
        build_baseline_report(filtered_tables.by_name()), "simple"
    )
    for table, counts in check_results.items():
        log.info("%s keeps %d rows", table, counts[ROW_COUNT])
    record_loads(warehouse, run_time, check_results)
    return warehouse.table("simple.sales_order_item_flat").replace(
        flatten_unchecked(filtered_tables)
    )
