"""Tests for end-to-end pipeline runs across all layers: data retention and recovery after an interruption."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tests.comparing import bag, collect_as_map, values
from tests.shop import AFTER, BEFORE, DURING, customer, export, item, order, sale, utc
from tillhouse.operators.ranges import TimeSlices, TimeWindow
from tillhouse.plans import daily, extracts
from tillhouse.plans.audit import AUDIT_TABLE, read_watermark
from tillhouse.plans.daily import warehouse_cumulative_run
from tillhouse.plans.first_build import warehouse_first_build
from tillhouse.schemas import MART_TABLE
from tillhouse.settings import INITIAL_HIGH_WATER_MARK, FIRST_RUN, SECOND_RUN
from tillhouse.sources.inputs import read_raw
from tillhouse.sources.tables import Warehouse

NEXT_DAY = utc("2021-07-07 08:00")


def test_cumulative_run_retains_all_days_and_resumes_after_interruption(
    spark, source, warehouse, stop_before_publishing
):
    source_dir = source(
        stored_customer=[customer(1)],
        sales_order_item_flat=[sale(9)],
        raw_customer=[customer(2)],
        raw_salesorder=[
            order(1, 1, modified_at=DURING),
            order(1, 1, created_at=DURING, modified_at=NEXT_DAY),
        ]
        + [order(2, 2, modified_at=NEXT_DAY), order(3, 3, modified_at=NEXT_DAY)],
        raw_salesorderitem=[
            item(1, 1),
            item(2, 1),
            item(2, 2, modified_at=NEXT_DAY),
            item(3, 3),
        ],
    )
    stop_before_publishing("sales_order_item_flat/00000003")
    with pytest.raises(InterruptedError):
        warehouse_cumulative_run(spark, source_dir, warehouse.root)
    assert read_watermark(warehouse) == FIRST_RUN
    assert values(warehouse.table(MART_TABLE).read(), "item_id") == [1, 2, 9]

    live_folders_before_retry = warehouse.table("ods.salesorderitem").live_folders()
    mart_df = warehouse_cumulative_run(spark, source_dir, warehouse.root)
    assert sorted(bag(mart_df, "item_id", "order_id").elements()) == [
        (1, 1),
        (2, 1),
        (2, 2),
        (9, 9),
    ]
    assert set(values(mart_df, "order_created_at")) == {BEFORE}
    assert (
        warehouse.table("ods.salesorderitem").live_folders()
        == live_folders_before_retry
    )
    assert (
        values(warehouse.table(AUDIT_TABLE).read(), "last_loaded") == [SECOND_RUN] * 8
    )

    assert bag(
        warehouse_cumulative_run(spark, source_dir, warehouse.root, run_time=FIRST_RUN)
    ) == bag(mart_df)
    assert read_watermark(warehouse) == SECOND_RUN


def test_items_join_to_stored_parents_missing_from_daily_batch(
    spark, source, warehouse
):
    # Synthetic data with duplicates and nulls: a SKU and an order number are reassigned on the second day.
    next_day_item = item(2, 1, modified_at=NEXT_DAY)
    source_dir = source(
        stored_customer=[customer(1), customer(None)],
        sales_order_item_flat=[
            sale(9),
            sale(9),
            sale(None),
            sale(4, order_id=None),
            sale(5, product_name=None),
        ],
        raw_customer=[customer(2), customer(2), customer(3, email=None)],
        raw_salesorder=[order(1), order(2, 2, order_number="N1", modified_at=NEXT_DAY)]
        + [order(3, 3, modified_at=NEXT_DAY), order(None, modified_at=NEXT_DAY)],
        raw_salesorderitem=[
            item(1, 1, modified_at=DURING),
            next_day_item,
            next_day_item,
        ]
        + [
            item(3, 2, 2, product_sku="S1", modified_at=AFTER),
            item(4, 3),
            item(5, 2, 5, product_name=None),
        ]
        + [item(6, None, modified_at=NEXT_DAY), item(None, 2)],
    )
    mart_df = warehouse_cumulative_run(spark, source_dir, warehouse.root)
    merged_rows = {(1, 1, 1, 1): 1, (2, 1, 1, 1): 1, (3, 2, 2, 2): 1}
    existing_rows = {
        (9, 9, 1, 1): 2,
        (None, None, 1, 1): 1,
        (4, None, 1, 1): 1,
        (5, 5, 1, 1): 1,
    }
    assert (
        bag(mart_df, "item_id", "order_id", "customer_id", "product_id")
        == merged_rows | existing_rows
    )
    assert values(warehouse.table("ods.salesorderitem").read(), "item_id") == [1, 2, 3]


def test_prefiltering_to_multi_day_window_preserves_daily_changes(spark, unruly_dir):
    raw = read_raw(spark, unruly_dir)
    scan_window = TimeWindow(INITIAL_HIGH_WATER_MARK, SECOND_RUN)
    filtered = extracts.narrowed_to(raw, scan_window)
    for day in TimeSlices(scan_window, timedelta(days=1)):
        expected = [
            bag(df) for df in extracts.changed_pairs(raw.orders, raw.items, day)
        ]
        assert all(expected)
        assert [
            bag(df)
            for df in extracts.changed_pairs(filtered.orders, filtered.items, day)
        ] == expected


def test_long_backlog_is_scanned_by_week_and_merged_by_day(
    spark, empty_dir, monkeypatch
):
    merge_calls = []
    backlog = TimeWindow(
        INITIAL_HIGH_WATER_MARK, INITIAL_HIGH_WATER_MARK + timedelta(days=15, hours=6)
    )
    monkeypatch.setattr(daily, "narrowed_to", lambda raw, scan_window: scan_window)
    monkeypatch.setattr(
        daily,
        "merge_window",
        lambda scan_window, warehouse, day, pattern: merge_calls.append(
            (scan_window, day)
        ),
    )
    warehouse_cumulative_run(spark, empty_dir, run_time=backlog.end)
    assert [day for _, day in merge_calls] == list(
        TimeSlices(backlog, timedelta(days=1))
    )
    assert (
        all(scan_window.covers(day) for scan_window, day in merge_calls)
        and len(dict(merge_calls)) == 3
    )


def test_failed_first_build_stage_skips_downstream_stages(
    spark, source, warehouse, tmp_path, stop_before_publishing
):
    timestamps = "2021-07-01 03:00:00,2021-07-01 12:00:00"
    source_dir = source(
        customer_csv=export(
            *(f"{n},Ada,Marsh,Female,ada@shop.example,\\N,Quay" for n in (1, 2))
        ),
        salesorder_csv=export(f"1,1,N1,{timestamps},10,1", f"2,2,N2,{timestamps},5,1"),
        salesorderitem_csv=export(
            f"1,1,1,S1,Scarf,1,0.1,0.1,{timestamps}",
            f"2,1,1,S1,Scarf,1,0.2,0.2,{timestamps}",
        ),
    )
    analysis_warehouse = Warehouse(spark, str(tmp_path / "outputs"))
    stop_before_publishing("lz/customer")
    with pytest.raises(InterruptedError):
        warehouse_first_build(
            spark, source_dir, warehouse.root, analysis_dir=analysis_warehouse.root
        )
    assert not warehouse.table("ods.customer").exists()

    totals_df = warehouse_first_build(
        spark, source_dir, warehouse.root, analysis_dir=analysis_warehouse.root
    )
    order_totals_df = totals_df.filter("table_name = 'salesorder'")
    assert collect_as_map(order_totals_df, "layer", "total_amount") == {
        "source": 15,
        "lz": 10,
        "ods": 10,
    }
    assert (
        values(totals_df.filter("layer = 'analysis'"), "total_amount")
        == [Decimal("0.30")] * 5
    )
    assert (
        analysis_warehouse.table("analysis.customer_rfm").exists()
        and not warehouse.table("analysis.customer_rfm").exists()
    )
