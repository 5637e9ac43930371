"""Tests for incremental upserts and table maintenance jobs."""

import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tests.comparing import (
    assert_matches_sql,
    bag,
    collect_as_map,
    collect_as_dicts,
    values,
)
from tests.shop import (
    AFTER,
    BEFORE,
    DURING,
    customer,
    append_input_file,
    item,
    order,
    sale,
)
from tillhouse.operators.frames import create_local_df
from tillhouse.plans import maintenance, upserts
from tillhouse.plans.audit import AUDIT_TABLE
from tillhouse.plans.merging import merge_into, read_candidate_parents
from tillhouse.schemas import LONG, MART, MART_TABLE, STRING, build_schema
from tillhouse.settings import INITIAL_HIGH_WATER_MARK, FIRST_RUN
from tillhouse.sources.id_ranges import RANGE_BITS
from tillhouse.sources.inputs import read_customers

MERGES = {
    "ods.customer": upserts.upsert_customers,
    "ods.product": upserts.upsert_products,
    "ods.salesorder": upserts.upsert_orders,
    "ods.salesorderitem": upserts.upsert_items,
    MART_TABLE: upserts.upsert_mart,
}


@pytest.mark.parametrize("table", MERGES)
def test_upsert_is_idempotent(spark, unruly_dir, warehouse, table):
    first_run_df = MERGES[table](spark, unruly_dir, warehouse.root)
    next_version = warehouse.table(table).next_number()
    rerun_df = MERGES[table](spark, unruly_dir, warehouse.root)
    assert warehouse.table(table).next_number() == next_version
    assert {"inserted", "updated"} <= set(values(first_run_df, "action"))
    assert set(values(rerun_df, "action")) == {"unchanged", "kept"}
    assert bag(warehouse.table(table).read()) == bag(first_run_df.drop("action"))


def test_merge_atomically_rewrites_only_affected_partitions(
    spark, warehouse, stop_before_publishing
):
    table = warehouse.table("test.notes", build_schema(id=LONG, note=STRING))
    range_size = 1 << RANGE_BITS
    existing = {
        -1: "a",
        0: "a",
        range_size: "a",
        range_size + 1: "a",
        2 * range_size: "a",
    }
    merge_into(table, create_local_df(spark, existing.items(), table.schema), ["id"])
    changes = {0: "a", range_size: "b", 3 * range_size: "b"}
    batch_df = create_local_df(spark, changes.items(), table.schema)
    assert {
        Path(file).parent.name
        for file in read_candidate_parents(table, batch_df, "id").inputFiles()
    } == {"ids22=0", "ids22=1"}

    stop_before_publishing("parts")
    with pytest.raises(InterruptedError):
        merge_into(table, batch_df, ["id"])
    assert collect_as_map(table.read(), "id", "note") == existing

    merge_into(table, batch_df, ["id"])
    assert collect_as_map(table.read(), "id", "note") == existing | changes
    live = [path.removeprefix(f"{table.path}/") for path in table.live_folders()]
    superseded = [path.removeprefix(f"{table.path}/") for path in table.superseded()]
    assert live == [
        *(f"00000001-whole/ids22={n}" for n in (-1, 0, 2)),
        *(f"00000003-parts/ids22={n}" for n in (1, 3)),
    ]
    assert superseded == ["00000001-whole/ids22=1", "00000002-parts"]


def test_merge_limits_file_count_for_sparse_ids(spark, warehouse):
    table = warehouse.table("test.notes", build_schema(id=LONG, note=STRING))
    merge_into(table, create_local_df(spark, [(1, "a")], table.schema), ["id"])
    merge_into(
        table, spark.range(1000).selectExpr("xxhash64(id) AS id", "'b' AS note"), ["id"]
    )
    assert table.read().count() == 1001 and len(table.read().inputFiles()) <= 256


def test_interrupted_merge_leaves_table_unchanged(
    spark, source, warehouse, stop_before_publishing
):
    input_dir = source(stored_customer=[customer(1)], raw_customer=[customer(2)])
    upserts.upsert_customers(spark, input_dir, warehouse.root)
    append_input_file(input_dir, "raw_customer", [customer(3)])
    stop_before_publishing("ods/customer")
    with pytest.raises(InterruptedError):
        upserts.upsert_customers(spark, input_dir, warehouse.root)
    assert values(warehouse.table("ods.customer").read(), "id") == [1, 2]
    merged_df = upserts.upsert_customers(spark, input_dir, warehouse.root)
    assert collect_as_map(merged_df, "id", "action") == {
        1: "kept",
        2: "unchanged",
        3: "inserted",
    }


def test_order_update_preserves_created_at(spark, source):
    input_dir = source(
        raw_salesorder=[order(1), order(1, created_at=DURING, modified_at=AFTER)]
    )
    (merged,) = collect_as_dicts(upserts.upsert_orders(spark, input_dir))
    assert (merged["created_at"], merged["modified_at"], merged["action"]) == (
        BEFORE,
        AFTER,
        "updated",
    )


def test_upsert_rejects_gap_between_initial_load_and_batch(spark, empty_dir):
    with pytest.raises(ValueError, match="gap"):
        upserts.upsert_items(
            spark, empty_dir, since=FIRST_RUN, loaded_until=INITIAL_HIGH_WATER_MARK
        )


def test_upsert_skips_orphan_rows(spark, source, warehouse):
    input_dir = source(
        stored_customer=[customer(1)],
        raw_salesorder=[
            order(1),
            order(1, 9, modified_at=AFTER),
            order(2, 9, modified_at=AFTER),
        ],
        raw_salesorderitem=[
            item(1, 1, modified_at=AFTER),
            item(2, 2, modified_at=AFTER),
        ],
    )
    assert set(
        bag(
            upserts.ods_upsert_job(spark, input_dir, warehouse.root).filter(
                "n_rows > 0"
            )
        )
    ) == {
        ("customer", "kept", 1),
        ("product", "inserted", 1),
        ("salesorder", "kept", 1),
        ("salesorder", "skipped", 2),
        ("salesorderitem", "inserted", 1),
        ("salesorderitem", "skipped", 1),
    }
    assert collect_as_map(
        warehouse.table("ods.salesorder").read(), "id", "customer_id"
    ) == {1: 1}
    assert warehouse.table(AUDIT_TABLE).read().count() == 4


def test_mart_retains_old_row_when_item_changes_order_id(spark, source):
    input_dir = source(
        sales_order_item_flat=[sale(1)],
        raw_customer=[customer(1)],
        raw_salesorder=[order(2)],
        raw_salesorderitem=[item(1, 2)],
    )
    assert collect_as_map(
        upserts.upsert_mart(spark, input_dir), "order_id", "action"
    ) == {1: "kept", 2: "inserted"}


def read_mart_audit(warehouse) -> dict[str, int]:
    return json.loads(
        collect_as_map(
            warehouse.table(AUDIT_TABLE).read(), "table_name", "data_quality"
        )[MART_TABLE]
    )


def test_existing_mart_rows_with_nulls_or_duplicates_are_returned_and_audited(
    spark, source, warehouse
):
    # Synthetic data that violates the mart's constraints, with one row in an ID range the batch does not touch.
    distant_id = 3 << RANGE_BITS
    matched_rows = [sale(1, item_price=10.001), sale(2, product_name=None)] * 2
    unmatched_rows = [
        sale(None),
        sale(1, order_id=None),
        sale(3, order_id=8),
        sale(3, order_id=8),
    ]
    input_dir = source(
        sales_order_item_flat=[
            *matched_rows,
            *unmatched_rows,
            sale(distant_id, item_price=-1.0),
        ],
        raw_customer=[customer(1)],
        raw_salesorder=[order(n) for n in (1, 2, 3)],
        raw_salesorderitem=[item(n, n) for n in (1, 2, 3, 3, None)],
    )
    assert bag(
        upserts.upsert_mart(spark, input_dir, warehouse.root),
        "item_id",
        "order_id",
        "item_price",
        "action",
    ) == {
        (1, 1, 10.0, "unchanged"): 2,
        (2, 2, 10.0, "updated"): 2,
        (3, 3, 10.0, "inserted"): 1,
        (None, None, 10.0, "kept"): 1,
        (1, None, 10.0, "kept"): 1,
        (3, 8, 10.0, "kept"): 2,
        (distant_id, distant_id, -1.0, "kept"): 1,
    }
    counts = {
        name: count for name, count in read_mart_audit(warehouse).items() if count
    }
    assert counts == {
        "inserted": 1,
        "updated": 2,
        "unchanged": 2,
        "kept": 5,
        "row_count": 10,
        "item_price_negative": 1,
    }


@pytest.mark.parametrize("n_stored", [0, 2])
def test_empty_batch_preserves_mart_and_records_all_audit_counts(
    spark, source, warehouse, n_stored
):
    input_dir = source(sales_order_item_flat=[sale(n) for n in range(n_stored)])
    assert (
        values(upserts.upsert_mart(spark, input_dir, warehouse.root), "action")
        == ["kept"] * n_stored
    )
    counts = read_mart_audit(warehouse)
    assert (counts.pop("kept"), counts.pop("row_count"), list(counts.values())) == (
        n_stored,
        n_stored,
        [0] * 11,
    )


def test_hash_partitions_are_balanced_and_preserve_all_rows(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    partitioned_df = maintenance.mart_hash_partition(spark, input_dir)
    assert_matches_sql(
        partitioned_df.drop("partition_no"), input_dir, "FROM sales_order_item_flat"
    )
    partition_sizes = Counter(values(partitioned_df, "partition_no"))
    assert sorted(partition_sizes) == list(range(16))
    assert all(
        0.8 <= size * 16 / partition_sizes.total() <= 1.2
        for size in partition_sizes.values()
    )


def test_partition_assignment_depends_only_on_partition_key(spark, source, warehouse):
    def assign_partitions(rows: list[dict], **kwargs) -> dict:
        input_dir = source(sales_order_item_flat=rows)
        return collect_as_map(
            maintenance.mart_hash_partition(spark, input_dir, **kwargs),
            "item_id",
            "partition_no",
        )

    partition_by_item = assign_partitions(
        [sale(n) for n in range(50)], warehouse_dir=warehouse.root
    )
    assert assign_partitions([sale(7, customer_id=3)]) == {7: partition_by_item[7]}
    repartitioned = assign_partitions(
        [], warehouse_dir=warehouse.root, key=["customer_id"], partitions=3
    )
    assert (len(repartitioned), len(set(repartitioned.values()))) == (50, 1)


def test_consolidation_replaces_partitioned_table_atomically(
    spark, unruly_dir, warehouse, stop_before_publishing
):
    def is_partitioned() -> bool:
        table = warehouse.table("lz.customer")
        assert bag(table.read()) == bag(read_customers(spark, unruly_dir))
        return any(Path(table.live_folders()[0]).glob("partition_no=*"))

    stop_before_publishing("00000002")
    with pytest.raises(InterruptedError):
        maintenance.landing_consolidate(spark, unruly_dir, warehouse.root, partitions=5)
    assert is_partitioned()
    maintenance.landing_consolidate(spark, unruly_dir, warehouse.root)
    assert not is_partitioned()


def test_csv_and_parquet_exports_match_and_are_overwritten_on_rerun(
    spark, unruly_dir, warehouse
):
    recent_count = maintenance.mart_export(
        spark, unruly_dir, warehouse.root, since=date(2021, 7, 6)
    ).count()
    csv_df = maintenance.mart_export(spark, unruly_dir, warehouse.root, since=None)
    assert 0 < recent_count < csv_df.count()
    assert bag(csv_df) == bag(warehouse.table("exports.mart_parquet", MART).read())
    assert_matches_sql(csv_df, unruly_dir, "FROM sales_order_item_flat")
