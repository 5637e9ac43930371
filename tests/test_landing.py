"""Tests for landing loads: change detection, slicing and recovery from interrupted runs."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql, bag, values
from tests.shop import AFTER, DURING, customer, append_input_file, item, order, utc
from tillhouse.plans import expected_sql, slicing
from tillhouse.plans.audit import (
    load_audit_merge,
    read_watermark,
    record_loads,
    write_watermark,
)
from tillhouse.plans.catch_up import LANDING_TABLES, landing_catch_up
from tillhouse.settings import CATCH_UP_RUN, INITIAL_HIGH_WATER_MARK, FIRST_RUN

CHANGED_ROWS_SQL = {
    "customer": expected_sql.CHANGED_CUSTOMERS,
    "salesorder": expected_sql.CHANGED_ORDERS,
    "salesorderitem": expected_sql.CHANGED_ITEMS,
}


@pytest.fixture
def small_shop(source) -> str:
    """Create four changed orders: 1 directly, 2 via an item, 3 with no items, and 4 after the load window."""
    return source(
        raw_customer=[customer(n) for n in (1, 2, 3, 4)],
        raw_salesorder=[
            order(1, 1, modified_at=INITIAL_HIGH_WATER_MARK),
            order(1, 1, order_number="earlier"),
            order(2, 2),
            order(3, 3, modified_at=DURING),
            order(4, 4, modified_at=FIRST_RUN),
        ],
        raw_salesorderitem=[
            item(10, 1),
            item(10, 1),
            item(20, 2, modified_at=DURING),
            item(21, 2),
            item(40, 4, modified_at=AFTER),
            item(90, 9, modified_at=DURING),
        ],
        load_audit=[
            {"table_name": "lz.salesorder", "last_loaded": utc("2021-07-05 00:06")}
        ],
    )


@pytest.mark.parametrize("table", CHANGED_ROWS_SQL)
def test_all_slicing_strategies_load_same_rows(spark, unruly_dir, warehouse, table):
    target = warehouse.table(f"lz.{table}")
    slicing.landing_time_slices(
        spark, unruly_dir, warehouse.root, table=table, slice_count=7
    )
    assert_matches_sql(target.read().distinct(), unruly_dir, CHANGED_ROWS_SQL[table])

    pages_df = slicing.landing_pages(
        spark, unruly_dir, warehouse.root, table=table, page_rows=50
    )
    assert_matches_sql(target.read(), unruly_dir, CHANGED_ROWS_SQL[table])
    assert all(
        size == reported_size <= 50
        for (_, reported_size), size in bag(pages_df, "page_no", "page_rows").items()
    )

    slices_df = slicing.landing_id_slices(
        spark, unruly_dir, warehouse.root, table=table, slice_count=3
    )
    assert_matches_sql(
        target.read(),
        unruly_dir,
        f"FROM ({CHANGED_ROWS_SQL[table]}) WHERE {target.schema.names[0]} IS NOT NULL",
    )
    assert sum(values(slices_df, "n_rows")) == target.read().count()


def test_retry_overwrites_only_the_retried_slice(spark, small_shop, warehouse):
    initial_rows = bag(slicing.landing_time_slices(spark, small_shop, warehouse.root))
    assert (
        bag(
            slicing.landing_time_slices(
                spark, small_shop, warehouse.root, retry_slice=1
            )
        )
        == initial_rows
    )
    superseded = [
        Path(path).name for path in warehouse.table("lz.salesorderitem").superseded()
    ]
    assert superseded == ["00000003-slice-1", "00000003-slice-1.published"]


@pytest.mark.parametrize(
    "other", [{"start": FIRST_RUN, "end": AFTER}, {"slice_count": 2}]
)
def test_retry_rejects_different_window_or_slice_count(
    spark, small_shop, warehouse, other
):
    slicing.landing_time_slices(spark, small_shop, warehouse.root)
    with pytest.raises(ValueError, match="no slice of this window"):
        slicing.landing_time_slices(
            spark, small_shop, warehouse.root, retry_slice=1, **other
        )
    assert values(warehouse.table("lz.salesorderitem").read(), "item_id") == [10, 20]


def test_page_count_is_respected_for_minimal_extract(spark, small_shop):
    assert set(
        bag(
            slicing.landing_pages(spark, small_shop, page_count=2), "page_no", "item_id"
        )
    ) == {(0, 10), (1, 20)}


def test_id_slicing_includes_empty_slices_and_skips_empty_load(
    spark, small_shop, warehouse
):
    slices_df = slicing.landing_id_slices(
        spark, small_shop, warehouse.root, slice_ids=4
    )
    assert set(bag(slices_df, "start_id", "end_id", "n_rows")) == {
        (10, 14, 1),
        (14, 18, 0),
        (18, 21, 1),
    }
    assert slicing.landing_id_slices(
        spark, small_shop, warehouse.root, start=CATCH_UP_RUN, end=CATCH_UP_RUN
    ).isEmpty()
    assert values(warehouse.table("lz.salesorderitem").read(), "item_id") == [10, 20]


def test_catch_up_resumes_from_first_incomplete_day(
    spark, small_shop, warehouse, stop_before_publishing
):
    stop_before_publishing("lz/customer", "day-2021-07-08")
    with pytest.raises(InterruptedError):
        landing_catch_up(spark, small_shop, warehouse.root, days_per_scan=2)
    assert read_watermark(warehouse) == FIRST_RUN
    completed_day_output = warehouse.table("lz.salesorder").folders_by_label()[
        "day-2021-07-06"
    ]

    counts_df = landing_catch_up(spark, small_shop, warehouse.root)
    assert_matches_sql(counts_df, small_shop, expected_sql.CATCH_UP_ROWS_PER_DAY)
    assert (
        warehouse.table("lz.salesorder").folders_by_label()["day-2021-07-06"]
        == completed_day_output
    )
    assert read_watermark(warehouse) == CATCH_UP_RUN


def read_landing_ids(warehouse) -> list[list[int]]:
    return [
        values(table.read(), table.schema.names[0])
        for table in map(warehouse.table, LANDING_TABLES)
    ]


def test_watermark_regression_is_logged(warehouse, caplog):
    write_watermark(warehouse, CATCH_UP_RUN)
    write_watermark(warehouse, FIRST_RUN)
    assert "mark falls" in caplog.text


def test_catch_up_uses_warehouse_watermarks_when_source_has_none(
    spark, tmp_path, warehouse, stop_before_publishing
):
    append_input_file(tmp_path, "raw_customer", [customer(1)])
    append_input_file(tmp_path, "raw_salesorder", [order(1)])
    append_input_file(
        tmp_path,
        "raw_salesorderitem",
        [item(1, modified_at=DURING), item(2, modified_at=AFTER)],
    )
    record_loads(warehouse, FIRST_RUN, {"lz.customer": {}})
    write_watermark(warehouse, FIRST_RUN)
    stop_before_publishing("high_water_mark")
    with pytest.raises(InterruptedError):
        landing_catch_up(spark, str(tmp_path), warehouse.root)

    counts_df = landing_catch_up(spark, str(tmp_path), warehouse.root).filter(
        "table_name = 'lz.salesorderitem'"
    )
    assert {day.day: n_rows for day, _, n_rows in bag(counts_df)} == {7: 0, 8: 1, 9: 0}
    assert read_watermark(warehouse) == CATCH_UP_RUN


def test_catch_up_is_noop_when_run_date_precedes_stored_watermarks(
    spark, small_shop, warehouse
):
    assert landing_catch_up(
        spark, small_shop, warehouse.root, run_date=date(2021, 7, 2)
    ).isEmpty()
    assert read_watermark(warehouse) is None


def test_load_audit_merge_is_idempotent(spark, small_shop, warehouse):
    assert values(load_audit_merge(spark, small_shop, warehouse.root), "action") == [
        "inserted",
        "inserted",
        "updated",
    ]
    assert (
        values(load_audit_merge(spark, small_shop, warehouse.root), "action")
        == ["unchanged"] * 3
    )
