"""Incremental loads that upsert changes into the stored tables instead of overwriting them.

A batch holds the rows modified at or after ``since``. A missing table is first backfilled up to ``since``,
or up to ``loaded_until`` if given, in which case the overlap is replayed without changes.
The single-table upserts return the full table, with the ``action`` taken on each row.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from tillhouse.operators.dedupe import keep_latest
from tillhouse.operators.frames import create_local_df, union_tagged, with_zero_counts
from tillhouse.operators.joins import KeyFilter
from tillhouse.operators.merge import MERGE_ACTIONS
from tillhouse.operators.ranges import to_utc_datetime
from tillhouse.plans import cleansing
from tillhouse.plans.audit import record_loads
from tillhouse.plans.cleansing import CleansedTables
from tillhouse.plans.mart import flatten
from tillhouse.plans.merging import (
    MergeResult,
    merge_into,
    merge_into_mart,
    read_candidate_parents,
    taken_over,
)
from tillhouse.plans.ods import read_or_cleanse_input
from tillhouse.quality.rules import collect_check_results, build_baseline_checks
from tillhouse.schemas import ID_COLUMN, MART_TABLE
from tillhouse.session import run_concurrently
from tillhouse.settings import INITIAL_HIGH_WATER_MARK, FIRST_RUN
from tillhouse.sources.id_ranges import write_range_partitioned
from tillhouse.sources.inputs import read_customers, read_items, read_orders
from tillhouse.sources.storage import checkpointed
from tillhouse.sources.tables import Warehouse

SKIPPED = "skipped"

# Columns that retain their stored value when a row is updated.
_PRESERVED_COLUMNS = {"salesorder": ("created_at",)}


def _merge_batch(
    warehouse: Warehouse,
    name: str,
    batch: DataFrame,
    batch_keys: KeyFilter | None = None,
) -> MergeResult:
    table = warehouse.table(f"ods.{name}")
    return merge_into(
        table,
        batch,
        [ID_COLUMN[name]],
        batch_keys,
        preserve=_PRESERVED_COLUMNS.get(name, ()),
    )


def merge_cleansed(
    batch: CleansedTables, warehouse: Warehouse
) -> dict[str, MergeResult]:
    """Merge checkpointed batches, parent tables first, skipping orders and items whose parent is still missing.

    The product and order outcomes include every stored row referenced by an item in the batch, so neither
    table has to be read again to check the items.
    """
    product_ids = KeyFilter(
        batch.products.select("product_id").union(batch.items.select("product_id")),
        "product_id",
    )
    order_ids = KeyFilter(
        batch.orders.select("id").union(batch.items.select("order_id")), "id"
    )
    tasks = {
        "customer": partial(_merge_batch, warehouse, "customer", batch.customers),
        "product": partial(
            _merge_batch, warehouse, "product", batch.products, product_ids
        ),
    }
    results = run_concurrently(warehouse.spark, tasks)

    def merge_without_orphans(
        name: str, flagged_df: DataFrame, batch_keys: KeyFilter
    ) -> None:
        results[name] = _merge_batch(
            warehouse,
            name,
            flagged_df.filter(isnull("missing")).drop("missing"),
            batch_keys,
        )

    customers = read_candidate_parents(
        results["customer"].table, batch.orders, "customer_id"
    )
    merge_without_orphans(
        "salesorder", cleansing.mark_orphan_orders(batch.orders, customers), order_ids
    )
    items = cleansing.mark_orphan_items(
        batch.items, results["salesorder"].outcome, results["product"].outcome
    )
    merge_without_orphans("salesorderitem", items, KeyFilter(batch.items, "item_id"))
    return results


def _prepare_batch(batch: DataFrame, load_history: Callable[[], object]) -> DataFrame:
    """Checkpoint and return the batch, running any backfill of its target table concurrently."""
    return run_concurrently(
        batch.sparkSession,
        {"history": load_history, "batch": partial(checkpointed, batch)},
    )["batch"]


def _prepare_incremental_batch(
    warehouse: Warehouse,
    name: str,
    raw: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
    since: datetime,
    loaded_until: datetime | None,
) -> DataFrame:
    table = warehouse.table(f"ods.{name}")
    history_end = to_utc_datetime(loaded_until or since)

    def load_history() -> None:
        if not table.exists():
            if history_end < to_utc_datetime(since):
                raise ValueError(
                    f"a first load up to {loaded_until} would leave a gap before {since}"
                )
            write_range_partitioned(
                table,
                deduplicate(raw.filter(col("modified_at") < history_end)),
                ID_COLUMN[name],
                raw,
            )

    return _prepare_batch(
        deduplicate(raw.filter(col("modified_at") >= to_utc_datetime(since))),
        load_history,
    )


def _get_latest_orders(raw: DataFrame) -> DataFrame:
    return keep_latest(
        cleansing.drop_invalid_rows(
            raw, cleansing.order_defects(), tolerate=("blank_text",)
        ),
        "id",
    )


def _prepare_customer_batch(warehouse: Warehouse, source_dir: str) -> DataFrame:
    batch = cleansing.cleanse_customers(read_customers(warehouse.spark, source_dir))
    return _prepare_batch(
        batch,
        partial(
            taken_over, warehouse.table("ods.customer"), source_dir, "stored_customer"
        ),
    )


def _prepare_product_batch(
    warehouse: Warehouse, source_dir: str, since: datetime
) -> DataFrame:
    raw = read_items(warehouse.spark, source_dir)
    return _prepare_incremental_batch(
        warehouse, "product", raw, cleansing.derive_products, since, since
    )


def _prepare_order_batch(
    warehouse: Warehouse,
    source_dir: str,
    since: datetime,
    loaded_until: datetime | None,
) -> DataFrame:
    raw = read_orders(warehouse.spark, source_dir)
    return _prepare_incremental_batch(
        warehouse, "salesorder", raw, _get_latest_orders, since, loaded_until
    )


def _items(
    warehouse: Warehouse,
    source_dir: str,
    since: datetime,
    loaded_until: datetime | None,
) -> DataFrame:
    raw = read_items(warehouse.spark, source_dir)
    return _prepare_incremental_batch(
        warehouse, "salesorderitem", raw, cleansing.cleanse_items, since, loaded_until
    )


def upsert_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cleanse the raw customers and upsert them into the customer table."""
    warehouse = Warehouse(spark, warehouse_dir)
    return _merge_batch(
        warehouse, "customer", _prepare_customer_batch(warehouse, source_dir)
    ).with_actions()


def upsert_products(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: datetime = INITIAL_HIGH_WATER_MARK,
) -> DataFrame:
    """Upsert the products derived from changed items into the product table. Products are never deleted."""
    warehouse = Warehouse(spark, warehouse_dir)
    return _merge_batch(
        warehouse, "product", _prepare_product_batch(warehouse, source_dir, since)
    ).with_actions()


def upsert_orders(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: datetime = INITIAL_HIGH_WATER_MARK,
    loaded_until: datetime | None = FIRST_RUN,
) -> DataFrame:
    """Upsert changed orders into the order table, preserving ``created_at`` on existing rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    return _merge_batch(
        warehouse,
        "salesorder",
        _prepare_order_batch(warehouse, source_dir, since, loaded_until),
    ).with_actions()


def upsert_items(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: datetime = INITIAL_HIGH_WATER_MARK,
    loaded_until: datetime | None = FIRST_RUN,
) -> DataFrame:
    """Upsert changed order items into the item table."""
    warehouse = Warehouse(spark, warehouse_dir)
    return _merge_batch(
        warehouse, "salesorderitem", _items(warehouse, source_dir, since, loaded_until)
    ).with_actions()


def upsert_mart(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime = FIRST_RUN,
) -> DataFrame:
    """Upsert newly flattened items into the mart, retaining its history, and audit the load."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = taken_over(warehouse.table(MART_TABLE), source_dir, "sales_order_item_flat")
    result = merge_into_mart(table, flatten(read_or_cleanse_input(spark, source_dir)))
    mart_df = table.read()
    counts = result.action_counts(
        build_baseline_checks("sales_order_item_flat", mart_df)
    )
    check_results = with_zero_counts(
        counts, create_local_df(spark, zip(MERGE_ACTIONS), "action string")
    )
    record_loads(
        warehouse, run_time, {MART_TABLE: dict(sorted(check_results.collect()))}
    )
    return result.with_actions()


def ods_upsert_job(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: datetime = INITIAL_HIGH_WATER_MARK,
    loaded_until: datetime | None = FIRST_RUN,
    run_time: datetime = FIRST_RUN,
) -> DataFrame:
    """Upsert customers, products, orders and items, parent tables first, and count the keys per action.

    Orders and items whose parent is missing after the merge are skipped. The counts are recorded in the audit log.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tasks = {
        "customer": partial(_prepare_customer_batch, warehouse, source_dir),
        "product": partial(_prepare_product_batch, warehouse, source_dir, since),
        "salesorder": partial(
            _prepare_order_batch, warehouse, source_dir, since, loaded_until
        ),
        "salesorderitem": partial(_items, warehouse, source_dir, since, loaded_until),
    }
    batches = run_concurrently(spark, tasks)
    results = merge_cleansed(CleansedTables(*batches.values()), warehouse)

    def count_actions(name: str) -> DataFrame:
        batch_increments = batches[name].select(lit(1))
        merged_decrements = results[name].batch.select(lit(-1))
        return (
            results[name]
            .action_counts()
            .union(batch_increments.union(merged_decrements).select(lit(SKIPPED), "*"))
        )

    table_action_pairs = [
        (name, action) for name in results for action in (*MERGE_ACTIONS, SKIPPED)
    ]
    expected_df = create_local_df(
        spark, table_action_pairs, "table_name string, action string"
    )
    counts = checkpointed(
        with_zero_counts(
            union_tagged({n: count_actions(n) for n in results}, "table_name"),
            expected_df,
        )
    )
    record_loads(warehouse, run_time, collect_check_results(counts, "ods"))
    return counts
