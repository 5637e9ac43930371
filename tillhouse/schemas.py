"""Schema definitions for the input and warehouse tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
INT = IntegerType()
STRING = StringType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(10, 2)
LINE_AMOUNT = DecimalType(12, 2)
TOTAL_AMOUNT = DecimalType(22, 2)

# Maximum length, in characters, of each length-limited warehouse column.
MAX_LENGTH = {
    "first_name": 100,
    "last_name": 100,
    "customer_name": 200,
    "email": 255,
    "order_number": 50,
    "product_sku": 50,
    "product_name": 255,
}


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + build_schema(**columns).fields)


CUSTOMER = build_schema(
    id=LONG,
    first_name=STRING,
    last_name=STRING,
    gender=STRING,
    email=STRING,
    billing_address=STRING,
    shipping_address=STRING,
)

ORDER = build_schema(
    id=LONG,
    customer_id=LONG,
    order_number=STRING,
    created_at=TIMESTAMP,
    modified_at=TIMESTAMP,
    order_total=PRICE,
    total_qty_ordered=INT,
)

RAW_ITEM = build_schema(
    item_id=LONG,
    order_id=LONG,
    product_id=LONG,
    product_sku=STRING,
    product_name=STRING,
    qty_ordered=INT,
    price=PRICE,
    line_total=LINE_AMOUNT,
    created_at=TIMESTAMP,
    modified_at=TIMESTAMP,
)

PRODUCT = build_schema(product_id=LONG, product_sku=STRING, product_name=STRING)

# In the cleansed layer, SKU and product name are normalized into the product table.
ITEM = StructType(
    [field for field in RAW_ITEM if field.name not in ("product_sku", "product_name")]
)

MART = build_schema(
    item_id=LONG,
    order_id=LONG,
    order_number=STRING,
    order_created_at=TIMESTAMP,
    order_total=DOUBLE,
    total_qty_ordered=INT,
    customer_id=LONG,
    customer_name=STRING,
    customer_gender=STRING,
    customer_email=STRING,
    product_id=LONG,
    product_sku=STRING,
    product_name=STRING,
    item_price=DOUBLE,
    item_qty_order=INT,
    item_unit_total=DOUBLE,
)
MART_KEY = ("item_id", "order_id")
# Mart files are sorted by these columns so that date filters can skip row groups.
MART_SORT_COLUMNS = ("order_created_at",)
MART_AMOUNTS = ("order_total", "item_price", "item_unit_total")
MART_TABLE = "dm.sales_order_item_flat"

EXPORT_LINE = build_schema(file_name=STRING, line_no=INT, line=STRING)
LOAD_AUDIT = build_schema(table_name=STRING, last_loaded=TIMESTAMP, data_quality=STRING)
HIGH_WATER_MARK = build_schema(mark=TIMESTAMP)
MONTHLY_SUMMARY = build_schema(
    month=STRING, total_sales=DOUBLE, total_orders=LONG, total_qty=LONG
)

# The ID column of each table, which is the same in every layer.
ID_COLUMN = {
    "customer": "id",
    "product": "product_id",
    "salesorder": "id",
    "salesorderitem": "item_id",
}

# The column summed for each table's control total.
AMOUNT_COLUMN = {"salesorder": "order_total", "salesorderitem": "line_total"}

# The layers that jobs read: ingested exports, landing zone, cleansed (ODS) and data mart.
LAYERS = ("source", "lz", "ods", "dm")

WAREHOUSE_TABLES = {
    "source.customer": CUSTOMER,
    "source.salesorder": ORDER,
    "source.salesorderitem": RAW_ITEM,
    "lz.customer": CUSTOMER,
    "lz.salesorder": ORDER,
    "lz.salesorderitem": RAW_ITEM,
    "staging.customer": CUSTOMER,
    "ods.customer": CUSTOMER,
    "ods.product": PRODUCT,
    "ods.salesorder": ORDER,
    "ods.salesorderitem": ITEM,
    "orphans.salesorder": extend_schema(ORDER, missing=STRING),
    "orphans.salesorderitem": extend_schema(ITEM, missing=STRING),
    MART_TABLE: MART,
    "dm.monthly_sales_summary": MONTHLY_SUMMARY,
    "meta.load_audit": LOAD_AUDIT,
    "meta.high_water_mark": HIGH_WATER_MARK,
}
