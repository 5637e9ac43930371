"""Validation and deduplication rules that produce one valid record per customer, product, order and item.

Each table's rejection rules are defined once, by name. Cleansing drops rows that match any rule, and the
quarantine stores the same rows with the name of the first matching rule, so the two stay consistent.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnotnull,
    isnull,
    lower,
    when,
)

from tillhouse import schemas
from tillhouse.functions.conditions import (
    any_negative,
    any_null,
    any_of,
    modified_before_created,
)
from tillhouse.functions.text import (
    UNWANTED_CHARS_PATTERN,
    clean,
    is_email,
    spelled_gender,
)
from tillhouse.operators.dedupe import keep_first, keep_latest, newest_first
from tillhouse.operators.frames import with_columns_no_pushdown
from tillhouse.operators.joins import flag_orphans
from tillhouse.quality.rules import ITEM_AMOUNTS, ORDER_AMOUNTS
from tillhouse.sources.inputs import RawTables

CUSTOMER_TEXT = (
    "first_name",
    "last_name",
    "gender",
    "email",
    "billing_address",
    "shipping_address",
)
OPTIONAL_CUSTOMER_TEXT = ("gender", "billing_address")
REQUIRED_CUSTOMER_COLUMNS = tuple(
    c for c in schemas.CUSTOMER.names if c not in OPTIONAL_CUSTOMER_TEXT
)
PRODUCT_TEXT = ("product_sku", "product_name")


class CleansedTables(NamedTuple):
    """The four tables of the cleansed layer."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the four tables keyed by warehouse table name, parent tables first."""
        return dict(zip(schemas.ID_COLUMN, self, strict=True))


def stored_text(name: str, pattern: str = UNWANTED_CHARS_PATTERN) -> Column:
    """Clean a text column, then truncate it to its maximum length in the warehouse."""
    return clean(name, pattern, schemas.MAX_LENGTH.get(name))


def _clean_text_columns(
    df: DataFrame, columns: tuple[str, ...], pattern: str
) -> DataFrame:
    return with_columns_no_pushdown(
        df, {name: stored_text(name, pattern) for name in columns}
    )


def customer_defects(text: Callable[[str], Column] = col) -> dict[str, Column]:
    """Return the rejection rules for customers. ``text`` maps a column name to its cleaned value."""
    return {
        "null_value": any_null(REQUIRED_CUSTOMER_COLUMNS),
        "blank_text": any_of(
            text(name) == "" for name in ("first_name", "last_name", "shipping_address")
        ),
        "bad_gender": isnotnull("gender") & isnull(spelled_gender(text("gender"))),
        "bad_email": ~is_email(text("email")),
    }


def order_defects(text: Callable[[str], Column] = col) -> dict[str, Column]:
    """Return the rejection rules for orders. ``text`` maps a column name to its cleaned value."""
    return {
        "null_value": any_null(schemas.ORDER.names),
        "blank_text": text("order_number") == "",
        "negative_value": any_negative(ORDER_AMOUNTS),
        "time_order": modified_before_created(),
    }


def item_defects() -> dict[str, Column]:
    """Return the rejection rules for items. SKU and name are validated when products are derived."""
    return {
        "null_value": any_null(schemas.ITEM.names),
        "negative_value": any_negative(ITEM_AMOUNTS),
        "time_order": modified_before_created(),
    }


def drop_invalid_rows(
    df: DataFrame, rules: Mapping[str, Column], tolerate: tuple[str, ...] = ()
) -> DataFrame:
    """Drop rows that match any rejection rule, ignoring the rules named in ``tolerate``."""
    return df.filter(
        ~any_of(condition for name, condition in rules.items() if name not in tolerate)
    )


def get_rejected_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return rejected rows with their original values and the first matching rule's name as ``reason``."""
    reason = coalesce(*[when(condition, name) for name, condition in rules.items()])
    return df.withColumn("reason", reason).filter(isnotnull("reason"))


def normalise_gender_and_email(customers: DataFrame) -> DataFrame:
    """Normalise gender to ``Female`` or ``Male`` and lowercase the email address."""
    return customers.withColumns(
        {"gender": spelled_gender("gender"), "email": lower("email")}
    )


def cleanse_customers(
    raw: DataFrame, pattern: str = UNWANTED_CHARS_PATTERN
) -> DataFrame:
    """Cleanse and deduplicate customers by id. They have no timestamp, so keep the valid row that sorts first."""
    valid_df = drop_invalid_rows(
        _clean_text_columns(raw, CUSTOMER_TEXT, pattern), customer_defects()
    )
    return keep_first(normalise_gender_and_email(valid_df), "id")


def filter_valid_orders(
    raw: DataFrame, pattern: str = UNWANTED_CHARS_PATTERN
) -> DataFrame:
    """Clean the order number and return all valid order versions."""
    return drop_invalid_rows(
        _clean_text_columns(raw, ("order_number",), pattern), order_defects()
    )


def cleanse_orders(raw: DataFrame, pattern: str = UNWANTED_CHARS_PATTERN) -> DataFrame:
    """Deduplicate valid orders by id and then by order number, keeping the latest version."""
    return keep_latest(
        keep_latest(filter_valid_orders(raw, pattern), "id"), "order_number"
    )


def usable_items(raw: DataFrame) -> DataFrame:
    """Return all valid item versions, projected to the cleansed schema. Supports streaming DataFrames."""
    return drop_invalid_rows(raw.select(*schemas.ITEM.names), item_defects())


def cleanse_items(raw: DataFrame) -> DataFrame:
    """Return the latest valid version of each item."""
    return keep_latest(usable_items(raw), "item_id")


def extract_product_records(
    raw_items: DataFrame, pattern: str = UNWANTED_CHARS_PATTERN
) -> DataFrame:
    """Extract valid product records from items, keeping ``modified_at`` and ``item_id`` for deduplication."""
    records = raw_items.select(*schemas.PRODUCT.names, "modified_at", "item_id")
    cleaned = _clean_text_columns(
        records.filter(isnotnull("product_id")), PRODUCT_TEXT, pattern
    )
    return cleaned.filter((col("product_sku") != "") & (col("product_name") != ""))


def product_record_order() -> list[Column]:
    """Return the deduplication order: null timestamps first, then newest, with ties broken by lowest item id."""
    return [newest_first(), asc_nulls_last("item_id")]


def deduplicate_products(records: DataFrame, key: str) -> DataFrame:
    """Keep the top-ranked record per ``key`` (product id or SKU)."""
    return keep_first(records, key, product_record_order())


def derive_products(
    raw_items: DataFrame, pattern: str = UNWANTED_CHARS_PATTERN
) -> DataFrame:
    """Derive products, deduplicated by id and then by SKU. If ids share a SKU, only the top-ranked one is kept."""
    deduplicated_by_id = deduplicate_products(
        extract_product_records(raw_items, pattern), "product_id"
    )
    return deduplicate_products(deduplicated_by_id, "product_sku").select(
        *schemas.PRODUCT.names
    )


def cleanse(raw: RawTables, pattern: str = UNWANTED_CHARS_PATTERN) -> CleansedTables:
    """Build the four cleansed tables independently. Foreign keys aren't enforced at this stage."""
    return CleansedTables(
        cleanse_customers(raw.customers, pattern),
        derive_products(raw.items, pattern),
        cleanse_orders(raw.orders, pattern),
        cleanse_items(raw.items),
    )


def mark_orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add a ``missing`` column: ``customer`` if the order has no matching customer, otherwise null."""
    flagged = flag_orphans(orders, "customer_id", customers, "id", "no_customer")
    return flagged.select(
        *orders.columns, when(col("no_customer"), "customer").alias("missing")
    )


def mark_orphan_items(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a ``missing`` column naming the absent parents: ``order``, ``product``, ``order_and_product`` or null."""
    flagged = flag_orphans(items, "product_id", products, "product_id", "no_product")
    flagged = flag_orphans(flagged, "order_id", orders, "id", "no_order")
    missing = (
        when(col("no_order") & col("no_product"), "order_and_product")
        .when(col("no_order"), "order")
        .when(col("no_product"), "product")
    )
    return flagged.select(*items.columns, missing.alias("missing"))
