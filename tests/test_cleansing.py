"""Tests for the cleansing rules and for loading the cleansed layer and the mart. The dirty values are synthetic."""

import json
from decimal import Decimal

import pytest

from tests.comparing import assert_matches_sql, bag, collect_as_map, values
from tests.shop import (
    AFTER,
    DURING,
    customer,
    create_input_df,
    item,
    order,
    generate_dirty_tables,
)
from tillhouse.plans import cleansing, expected_sql, ods
from tillhouse.plans.audit import AUDIT_TABLE, read_watermark
from tillhouse.plans.daily import warehouse_daily_run
from tillhouse.plans.mart import flatten, mart_job, simple_warehouse_job
from tillhouse.quality.counting import DataQualityError
from tillhouse.quality.reports import dq_cleansed_report
from tillhouse.schemas import MART_TABLE
from tillhouse.settings import FIRST_RUN
from tillhouse.sources.inputs import read_items, read_raw


def test_customers_are_cleaned_before_validation(spark):
    rows = [
        customer(1, first_name="Ada  ", gender=" MALE ", email="Ada@Shop.Example\r"),
        customer(2, gender=None),
        customer(3, gender=""),
        customer(4, first_name="  "),
        customer(5, email="a" * 250 + "@shop.example"),
    ]
    cleansed_df = cleansing.cleanse_customers(
        create_input_df(spark, "raw_customer", rows)
    )
    expected = {
        (1, "Ada", "Male", "ada@shop.example"),
        (2, "Ada", None, "ada@shop.example"),
    }
    assert set(bag(cleansed_df, "id", "first_name", "gender", "email")) == expected


def test_cleaning_pattern_is_configurable(spark, source):
    source_dir = source(raw_customer=[customer(1, first_name="A#da\t")])
    assert values(ods.ods_customer(spark, source_dir, pattern="#"), "first_name") == [
        "Ada\t"
    ]


def test_keeps_latest_valid_version_when_newer_version_is_invalid(spark):
    versions = [
        item(1),
        item(1, qty_ordered=2, modified_at=DURING),
        item(1, price=Decimal(-1), modified_at=AFTER),
    ]
    assert values(
        cleansing.cleanse_items(create_input_df(spark, "raw_salesorderitem", versions)),
        "qty_ordered",
    ) == [2]


def test_drops_order_whose_number_is_reassigned(spark):
    versions = [
        order(1),
        order(1, order_number="N2", modified_at=DURING),
        order(2, order_number="N2\r", modified_at=AFTER),
    ]
    assert collect_as_map(
        cleansing.cleanse_orders(create_input_df(spark, "raw_salesorder", versions)),
        "id",
        "order_number",
    ) == {2: "N2"}


def test_reassigned_sku_orphans_items_unless_joined_by_sku(spark, source, warehouse):
    source_dir = source(
        raw_customer=[customer(1)],
        raw_salesorder=[order(1), order(2, customer_id=9)],
        raw_salesorderitem=[
            item(1, 1, 1),
            item(2, 1, 2, product_sku="S1", modified_at=AFTER),
            item(3, 2, 1),
            item(4, 2, 4),
        ],
    )
    purged_df = ods.ods_orphan_purge(spark, source_dir, warehouse.root)
    assert collect_as_map(purged_df, "missing", "row_id") == {
        "customer": 2,
        "product": 1,
        "order_and_product": 3,
        "order": 4,
    }
    assert values(warehouse.table("ods.salesorderitem").read(), "item_id") == [2]
    assert collect_as_map(
        ods.items_by_sku(spark, source_dir), "item_id", "product_id"
    ) == {1: 2, 2: 2, 3: 2, 4: 4}


def test_every_raw_row_is_either_valid_or_quarantined_unchanged(
    spark, unruly_dir, warehouse
):
    ods.ods_rejected_rows(spark, unruly_dir, warehouse.root)
    raw_df = read_items(spark, unruly_dir)
    quarantined_df = warehouse.table("quarantine.salesorderitem").read(raw_df.schema)
    assert bag(quarantined_df) + bag(
        cleansing.drop_invalid_rows(raw_df, cleansing.item_defects())
    ) == bag(raw_df)


def test_duplicating_and_reordering_raw_rows_does_not_change_mart(spark, source):
    raw_tables = {
        name: rows
        for name, rows in generate_dirty_tables(seed=3).items()
        if name.startswith("raw_")
    }
    duplicated_dir = source(
        files=4, **{name: rows[::-1] + rows[::2] for name, rows in raw_tables.items()}
    )
    assert_matches_sql(
        flatten(cleansing.cleanse(read_raw(spark, duplicated_dir))),
        source(**raw_tables),
        expected_sql.FULL_MART,
    )


def test_layers_can_be_loaded_separately(spark, unruly_dir, warehouse):
    ods.ods_job(spark, unruly_dir, warehouse.root)
    ods_dir = f"{warehouse.root}/ods"
    assert set(
        values(dq_cleansed_report(spark, ods_dir).filter("n_rows > 0"), "check_name")
    ) == {"row_count"}
    assert ods.ods_orphan_purge(spark, ods_dir, warehouse.root).isEmpty()
    assert_matches_sql(
        mart_job(spark, ods_dir, warehouse.root), unruly_dir, expected_sql.FULL_MART
    )


def test_constraint_violation_blocks_publishing_and_skips_downstream_stages(
    spark, unruly_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(cleansing, "cleanse_items", cleansing.usable_items)
    with pytest.raises(DataQualityError) as error:
        warehouse_daily_run(spark, unruly_dir, warehouse.root)
    assert list(error.value.failures) == ["ods.salesorderitem key_violations"]
    assert warehouse.table("lz.customer").exists()
    assert not warehouse.table("ods.customer").exists()
    assert not warehouse.table(MART_TABLE).exists()


def test_daily_run_can_be_retried_after_interruption(
    spark, unruly_dir, warehouse, stop_before_publishing
):
    stop_before_publishing("ods/salesorderitem")
    with pytest.raises(InterruptedError):
        warehouse_daily_run(spark, unruly_dir, warehouse.root, from_mark=True)
    mart_df = warehouse_daily_run(spark, unruly_dir, warehouse.root, from_mark=True)
    assert_matches_sql(mart_df, unruly_dir, expected_sql.ONE_DAY_MART)
    assert read_watermark(warehouse) == FIRST_RUN
    audit = collect_as_map(
        warehouse.table(AUDIT_TABLE).read(), "table_name", "data_quality"
    )
    assert len(audit) == 8
    for name, metrics_json in audit.items():
        assert (
            json.loads(metrics_json)["row_count"]
            == warehouse.table(name).read().count()
            > 0
        )


def test_simple_load_fans_out_duplicates_and_audits_row_counts(
    spark, source, warehouse
):
    source_dir = source(
        raw_customer=[
            customer(1, email="zoë@shop.example\n"),
            customer(1),
            customer(1, email="a+b@shop.example"),
        ],
        raw_salesorder=[order(1), order(1, order_total=None)],
        raw_salesorderitem=[item(1, qty_ordered=-1)] * 3,
    )
    assert simple_warehouse_job(spark, source_dir, warehouse.root).count() == 6
    audit = collect_as_map(
        warehouse.table(AUDIT_TABLE).read(), "table_name", "data_quality"
    )
    row_counts = {
        name: json.loads(metrics_json)["row_count"]
        for name, metrics_json in audit.items()
    }
    assert row_counts == {
        "simple.customer": 2,
        "simple.salesorder": 1,
        "simple.salesorderitem": 3,
    }
