"""Read job inputs using their declared schemas.

A source folder holds each input as ``<name>.parquet``, either a file or a folder of files. A warehouse
layer, such as ``<warehouse>/lz``, can also be used as the source folder, so that one job's output is the
next job's input.
"""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse import schemas
from tillhouse.operators.ranges import to_utc_datetime
from tillhouse.sources import storage
from tillhouse.sources.tables import Warehouse

INPUT_SCHEMAS = {
    "raw_customer": schemas.CUSTOMER,
    "raw_salesorder": schemas.ORDER,
    "raw_salesorderitem": schemas.RAW_ITEM,
    "customer_csv": schemas.EXPORT_LINE,
    "salesorder_csv": schemas.EXPORT_LINE,
    "salesorderitem_csv": schemas.EXPORT_LINE,
    "stored_customer": schemas.CUSTOMER,
    "sales_order_item_flat": schemas.MART,
    "load_audit": schemas.LOAD_AUDIT,
}

# The table to read for each input when the source folder is a warehouse layer.
_INPUT_TABLE_ALIASES = {
    "raw_customer": "{layer}.customer",
    "raw_salesorder": "{layer}.salesorder",
    "raw_salesorderitem": "{layer}.salesorderitem",
    "stored_customer": "ods.customer",
    "sales_order_item_flat": schemas.MART_TABLE,
    "load_audit": "meta.load_audit",
}


class RawTables(NamedTuple):
    """Raw customers, orders and items from the source system, with no keys or constraints enforced."""

    customers: DataFrame
    orders: DataFrame
    items: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the three DataFrames keyed by warehouse table name, parent tables first."""
        return {
            "customer": self.customers,
            "salesorder": self.orders,
            "salesorderitem": self.items,
        }


def locate_layer(spark: SparkSession, source_dir: str) -> tuple[Warehouse, str] | None:
    """Resolve ``source_dir`` to a warehouse and layer, or return ``None`` if it doesn't end in a layer name."""
    root, _, layer = source_dir.rstrip("/").rpartition("/")
    return (Warehouse(spark, root or "."), layer) if layer in schemas.LAYERS else None


def find_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    """Read the input ``name``, or return ``None`` if it is missing from ``source_dir``."""
    path = f"{source_dir}/{name}.parquet"
    if storage.exists(spark, path):
        return (
            spark.read.schema(INPUT_SCHEMAS[name])
            .parquet(path)
            .select(*INPUT_SCHEMAS[name].names)
        )
    if (
        name not in _INPUT_TABLE_ALIASES
        or (location := locate_layer(spark, source_dir)) is None
    ):
        return None
    warehouse, layer = location
    table = warehouse.table(_INPUT_TABLE_ALIASES[name].format(layer=layer))
    return table.read() if table.exists() else None


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the input ``name``. Raise if it is missing, so that it can't be mistaken for an empty input."""
    df = find_input(spark, source_dir, name)
    if df is None:
        raise FileNotFoundError(f"{source_dir} holds no input {name}")
    return df


def read_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw customer records."""
    return read_input(spark, source_dir, "raw_customer")


def read_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw order header versions."""
    return read_input(spark, source_dir, "raw_salesorder")


def read_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw order item versions."""
    return read_input(spark, source_dir, "raw_salesorderitem")


def read_raw(spark: SparkSession, source_dir: str) -> RawTables:
    """Read all three raw tables."""
    return RawTables(
        *(read(spark, source_dir) for read in (read_customers, read_orders, read_items))
    )


def read_mart(
    spark: SparkSession, source_dir: str, since: date | datetime | None = None
) -> DataFrame:
    """Read the order-item mart, optionally filtered to orders created at or after ``since`` (UTC)."""
    mart = read_input(spark, source_dir, "sales_order_item_flat")
    return (
        mart
        if since is None
        else mart.filter(col("order_created_at") >= to_utc_datetime(since))
    )
