"""Repartition, compact and export tables without changing their rows."""

from collections.abc import Sequence
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillhouse.plans.landed import get_recorded_windows, record_windows
from tillhouse.schemas import (
    INT,
    MART,
    MART_KEY,
    MART_SORT_COLUMNS,
    MART_TABLE,
    extend_schema,
)
from tillhouse.session import run_concurrently
from tillhouse.settings import FIRST_EXPORT_DATE, HASH_PARTITIONS
from tillhouse.sources.formats import CSV
from tillhouse.sources.inputs import read_customers, read_mart
from tillhouse.sources.tables import (
    PARTITION_COLUMN,
    StagedWrite,
    Table,
    Warehouse,
    publish_all,
)


def _publish_if_complete(
    staged_write: StagedWrite, original_df: DataFrame
) -> DataFrame:
    row_counts = run_concurrently(
        original_df.sparkSession,
        {"written": staged_write.rows.count, "original": original_df.count},
    )
    if row_counts["written"] != row_counts["original"]:
        raise RuntimeError(
            f"{staged_write.folder} holds {row_counts['written']} rows instead of {row_counts['original']}"
        )
    return record_windows(
        staged_write,
        *chain.from_iterable(get_recorded_windows(staged_write.table).values()),
    ).publish()


def _read_current_rows(table: Table) -> DataFrame:
    if not table.exists():
        raise FileNotFoundError(f"there is no table at {table.path}")
    return table.read_as_stored()


def hash_partition(
    table: Table,
    key: Sequence[str],
    partitions: int = HASH_PARTITIONS,
    df: DataFrame | None = None,
) -> DataFrame:
    """Rewrite a table hash-partitioned by ``key``, replacing its contents with ``df`` if provided.

    Returns the new table with each row's ``partition_no``.
    """
    df = _read_current_rows(table) if df is None else df
    sort_columns = [name for name in MART_SORT_COLUMNS if name in df.columns]
    _publish_if_complete(table.stage_hashed(df, key, partitions, sort_columns), df)
    return table.read(extend_schema(df.schema, **{PARTITION_COLUMN: INT}))


def compact_table(table: Table) -> DataFrame:
    """Rewrite all partitions and appends of a table as one unpartitioned table of the same name.

    Preserves all stored columns and, for landing tables, the window markers. The scan bin-packs
    small files into full-sized tasks, so compaction needs no shuffle.
    """
    df = _read_current_rows(table)
    return _publish_if_complete(table.stage(df), df)


def mart_hash_partition(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    table_name: str = MART_TABLE,
    key: Sequence[str] = MART_KEY,
    partitions: int = HASH_PARTITIONS,
) -> DataFrame:
    """Rewrite the mart, or another warehouse table, into evenly sized hash partitions by ``key``.

    If the warehouse has no mart, it is initialised from ``source_dir``. Returns the rows with ``partition_no``.
    """
    table = Warehouse(spark, warehouse_dir).table(table_name)
    source_mart = (
        read_mart(spark, source_dir)
        if table_name == MART_TABLE and not table.exists()
        else None
    )
    return hash_partition(table, key, partitions, source_mart)


def landing_consolidate(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    partitions: int = HASH_PARTITIONS,
) -> DataFrame:
    """Compact the partitioned customer landing table and return each distinct row with its count, ``n_copies``.

    If the table does not exist, all raw customers are first loaded into ``partitions`` hash partitions.
    """
    table = Warehouse(spark, warehouse_dir).table("lz.customer")
    if not table.exists():
        table.stage_hashed(
            read_customers(spark, source_dir), ["id"], partitions
        ).publish()
    return (
        compact_table(table)
        .groupBy(*table.schema.names)
        .agg(count("*").alias("n_copies"))
    )


def mart_export(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: date | None = FIRST_EXPORT_DATE,
) -> DataFrame:
    """Export mart rows dated on or after ``since`` to Parquet and CSV, and return the rows read back from the CSV."""
    mart = read_mart(spark, source_dir, since)
    warehouse = Warehouse(spark, warehouse_dir)
    staged_writes = run_concurrently(
        spark,
        {
            "parquet": lambda: warehouse.table("exports.mart_parquet", MART).stage(
                mart
            ),
            "csv": lambda: warehouse.table("exports.mart_csv", MART, CSV).stage(mart),
        },
    )
    publish_all(staged_writes.values())
    return staged_writes["csv"].rows
