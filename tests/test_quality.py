"""Tests for data quality report failure modes and the pre-load gate."""

import pytest

from tests.comparing import collect_as_map, collect_as_dicts, values
from tests.shop import customer, item, order, sale
from tillhouse.operators.frames import create_local_df
from tillhouse.quality import gate, reports
from tillhouse.quality.counting import DataQualityError, compute_orphan_statistics
from tillhouse.sources.inputs import read_raw

VALID_INPUTS = {
    "raw_customer": [customer(1)],
    "raw_salesorder": [order(1)],
    "raw_salesorderitem": [item(1)],
}


@pytest.mark.parametrize(
    ("parent_keys", "n_orphans", "n_strict", "n_bad_parents"),
    [([1, 1], 2, 2, 2), ([1, None], 2, 0, 1), ([], 3, 4, 0)],
)
def test_null_parent_key_excludes_orphans_from_strict_count(
    spark, parent_keys, n_orphans, n_strict, n_bad_parents
):
    child_df = create_local_df(spark, zip([1, 2, 2, None]), "parent long")
    (stats,) = collect_as_dicts(
        compute_orphan_statistics(
            child_df,
            "parent",
            create_local_df(spark, zip(parent_keys), "id long"),
            "id",
        )
    )
    assert tuple(stats.values()) == (4, 1, n_orphans, n_strict, n_bad_parents)


def test_strict_mode_accepts_valid_tables(spark, source):
    input_dir = source(**VALID_INPUTS, sales_order_item_flat=[sale(1)])
    assert (
        values(
            reports.dq_constraint_violations(spark, input_dir, strict=True), "passed"
        )
        == [True] * 12
    )
    assert (
        values(reports.dq_flat_validation(spark, input_dir, strict=True), "n_rows")
        == [0] * 42
    )


def test_strict_mode_reports_every_violated_constraint(spark, source):
    input_dir = source(
        **VALID_INPUTS
        | {"raw_salesorder": [order(1), order(1, customer_id=5, total_qty_ordered=-1)]}
    )
    with pytest.raises(DataQualityError) as exc:
        reports.dq_constraint_violations(spark, input_dir, strict=True)
    assert exc.value.failures == {
        "order_pk": 2,
        "order_number_unique": 2,
        "order_customer_fk": 1,
        "order_amounts": 1,
    }


def test_strict_validation_reports_one_message_per_failed_rule(spark, source):
    customers = [
        customer(1, gender="other"),
        customer(1, gender="other"),
        customer(2, email=None),
    ]
    input_dir = source(
        **VALID_INPUTS | {"raw_customer": customers},
        sales_order_item_flat=[sale(1, item_price=-1.0)]
    )
    with pytest.raises(DataQualityError) as exc:
        reports.dq_flat_validation(spark, input_dir, strict=True)
    assert exc.value.failures == {
        "stored item_price_negative": 1,
        "unchecked customer_gender_invalid": 2,
    }
    assert len(str(exc.value).splitlines()) == 2


def test_mart_report_flags_rows_that_fail_load_validation(spark, source):
    rows = [
        sale(1),
        sale(1, customer_email="nobody"),
        sale(2, product_sku=None, item_qty_order=-1),
    ]
    report_df = reports.dq_mart_report(
        spark, source(sales_order_item_flat=rows)
    ).filter("n_rows > 0")
    assert collect_as_map(report_df, "check_name", "n_rows") == {
        "row_count": 3,
        "key_violations": 2,
        "customer_email_malformed": 1,
        "product_sku_nulls": 1,
        "item_qty_order_negative": 1,
    }


def test_empty_source_skips_load_without_failing(spark, source):
    input_dir = source(raw_customer=[customer(1)])
    assert values(gate.load_gate(spark, input_dir), "all_ready") == [False] * 3
    assert not gate.should_load(read_raw(spark, input_dir).by_name())
    assert gate.should_load(read_raw(spark, input_dir).by_name(), rule=any)
    assert gate.should_load(read_raw(spark, source(**VALID_INPUTS)).by_name())
