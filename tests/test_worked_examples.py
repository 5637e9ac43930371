"""Tests with hand-computed expected results, covering boundary values, ties and nulls."""

from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import bag, collect_as_map
from tests.shop import customer, item, order, sale, utc
from tillhouse.analytics import customers, orders, pairs, products, rfm, sales
from tillhouse.plans import ods
from tillhouse.quality import mismatches, reports
from tillhouse.sources.formats import CSV


def make_sale_at(
    item_id: int, created_at: str, total: float, quantity: int = 1, **overrides
) -> dict:
    return sale(
        item_id,
        order_created_at=utc(created_at),
        item_unit_total=total,
        item_qty_order=quantity,
        **overrides,
    )


@pytest.fixture
def turn_of_the_year(source) -> str:
    """Order 1 has rows on Thursday 31 December and Friday 1 January; order 3 has zero sales."""
    rows = [
        make_sale_at(1, "2020-12-31 23:59:59", 0.1, order_id=1),
        make_sale_at(2, "2021-01-01 00:00:00", 0.2, 2, order_id=1),
        make_sale_at(3, "2021-01-03 23:59:59", 0.0, 0),
        make_sale_at(4, "2021-03-01 19:59:59", 5.0),
    ]
    return source(sales_order_item_flat=rows)


def test_order_spanning_two_months_counts_in_each_month_but_once_per_week(
    spark, turn_of_the_year
):
    expected_monthly = {
        (date(2020, 12, 1), 0.1, 1, 1),
        (date(2021, 1, 1), 0.2, 2, 2),
        (date(2021, 3, 1), 5.0, 1, 1),
    }
    expected_weekly = {(date(2020, 12, 28), 0.3, 2, 3), (date(2021, 3, 1), 5.0, 1, 1)}
    metric_cols = ("total_sales", "total_orders", "total_qty")
    weekly_df = sales.sales_weekly(spark, turn_of_the_year)
    assert (
        set(
            bag(
                sales.sales_monthly(spark, turn_of_the_year),
                "order_month_start",
                *metric_cols,
            )
        )
        == expected_monthly
    )
    assert set(bag(weekly_df, "order_week_start", *metric_cols)) == expected_weekly
    assert ("2020-12-28/2021-01-03",) in bag(weekly_df, "order_week")
    expected_trend = {("Monthly", *month) for month in expected_monthly} | {
        ("Weekly", *week) for week in expected_weekly
    }
    assert set(bag(sales.sales_trend(spark, turn_of_the_year))) == expected_trend


def test_weekdays_use_utc_and_local_time_uses_utc_plus_four(spark, turn_of_the_year):
    assert set(bag(sales.sales_by_weekday(spark, turn_of_the_year))) == {
        ("Monday", 1, 5.0, 1, 1),
        ("Thursday", 4, 0.1, 1, 1),
        ("Friday", 5, 0.2, 1, 2),
        ("Sunday", 7, 0.0, 1, 0),
    }
    assert set(bag(sales.sales_by_local_time(spark, turn_of_the_year))) == {
        ("Friday   ", 3, 1, 1, 0.1, 1),
        ("Friday   ", 4, 1, 2, 0.2, 0),
        ("Monday   ", 3, 1, 0, 0.0, 1),
        ("Monday   ", 23, 1, 1, 5.0, 0),
    }


def test_customer_min_merge_takes_minimum_of_each_column_independently(spark, source):
    records = [
        customer(
            1, first_name=" Zoe ", last_name="Abel", gender=None, email="Z@shop.example"
        ),
        customer(1, first_name="ada", gender=" MALE", billing_address=""),
        customer(1, first_name="Abe", email=" untrimmed@shop.example"),
    ]
    merged_df = ods.customer_min_merge(spark, source(raw_customer=records))
    assert list(bag(merged_df)) == [
        (1, "Zoe", "Abel", "Male", "ada@shop.example", "", "1 Quay Road", 2)
    ]


def test_retention_uses_calendar_months_and_includes_zero_value_rows(spark, source):
    rows = [
        make_sale_at(1, "2020-12-31 23:00", 1.0),
        make_sale_at(2, "2020-12-01 00:00", 2.0, customer_id=2),
        make_sale_at(3, "2021-01-01 00:00", 0.0, customer_name="Renamed"),
        make_sale_at(4, "2021-03-31 00:00", 4.0, customer_id=2),
    ]
    assert set(
        bag(customers.cohort_retention(spark, source(sales_order_item_flat=rows)))
    ) == {
        ("2020-12", 0, 2, 2, 1.0, 3.0),
        ("2020-12", 1, 2, 1, 0.5, 0.0),
        ("2020-12", 3, 2, 1, 0.5, 4.0),
    }


def test_dirty_text_report_counts_code_points_and_ignores_nulls(spark, source):
    # The malformed names are synthetic test data.
    names = ["A da", " A\t da ", "Â", "", None]
    report_df = reports.dq_dirty_text(
        spark, source(raw_customer=[customer(1, first_name=name) for name in names])
    )
    metrics = {name: counts for name, *counts in bag(report_df)}
    assert (metrics["first_name"], metrics["billing_address"], len(metrics)) == (
        [4, 2, 2, 4, 4, 2],
        [0] * 6,
        9,
    )


def test_reconciliation_flags_one_cent_gap_but_ignores_floating_point_error(
    spark, source
):
    def make_order_rows(order_id: int, order_total: float, quantity: int) -> list[dict]:
        order_fields = {"order_id": order_id, "total_qty_ordered": quantity}
        return [
            sale(n, item_unit_total=n / 10, order_total=total, **order_fields)
            for n, total in ((1, 0.0), (2, order_total))
        ]

    source_dir = source(
        sales_order_item_flat=make_order_rows(1, 0.3, 2)
        + make_order_rows(2, 0.29, 2)
        + make_order_rows(3, 0.3, 3)
    )
    gaps = collect_as_map(
        mismatches.dq_order_reconciliation(spark, source_dir), "order_id", "total_gap"
    )
    assert gaps == {2: Decimal("-0.01"), 3: 0}


def test_order_uses_first_non_null_gender_and_weekday_of_earliest_date(spark, source):
    rows = [
        make_sale_at(1, "2021-07-06 08:00", 1.0, 1, order_id=1, customer_gender=None),
        make_sale_at(2, "2021-07-06 08:00", 1.0, 2, order_id=1, customer_gender="Male"),
        make_sale_at(3, "2021-07-05 08:00", 1.0, 3, order_id=1),
        make_sale_at(4, "2021-07-05 08:00", 1.0, 0, customer_gender=None),
    ]
    breakdown = bag(
        orders.order_size_breakdown(spark, source(sales_order_item_flat=rows))
    )
    assert {row for row in breakdown if row[3]} == {
        ("gender", "Male", None, 1, 6.0),
        ("weekday", "Monday", 1, 2, 3.0),
    }
    assert ("weekday", "Tuesday", 2, 0, None) in breakdown and len(breakdown) == 8


def test_ties_get_average_rank_and_last_bin_includes_upper_bound(spark, source):
    rows = [
        sale(n, item_price=price, item_qty_order=n + 1)
        for n, price in enumerate([1.0, 1.0, 3.0, 5.0])
    ]
    source_dir = source(sales_order_item_flat=rows)
    pair_filter = "column_a = 'item_price' AND column_b = 'item_qty_order'"
    rho = collect_as_map(
        pairs.rank_correlations(spark, source_dir).filter("column_a = 'item_price'"),
        "column_b",
        "rho",
    )
    assert (rho["item_qty_order"], rho["item_unit_total"]) == (
        pytest.approx(0.9**0.5),
        None,
    )
    bin_counts = bag(
        pairs.pair_histograms(spark, source_dir, bins=2).filter(pair_filter),
        "start_a",
        "start_b",
        "n_rows",
    )
    assert set(bin_counts) == {(1.0, 1.0, 2), (3.0, 2.5, 2)}


def test_published_rankings_break_ties_by_id_and_round_trip_through_csv(
    spark, source, warehouse
):
    name = 'say "hi", twice'
    rows = [
        sale(
            n,
            product_id=n,
            customer_id=n,
            product_name=name,
            customer_name=name,
            item_qty_order=q,
            item_unit_total=t,
        )
        for n, q, t in [(3, 5, 1.0), (2, 5, 9.0), (1, 1, 9.0)]
    ]
    source_dir = source(sales_order_item_flat=rows)
    for job, entity, expected_ids in (
        (products.top_products, "product", (2, 3)),
        (rfm.top_customers, "customer", (1, 2)),
    ):
        schema = job(spark, source_dir, warehouse.root, size=2).drop("ranking").schema
        published_df = warehouse.table(f"analysis.{job.__name__}", schema, CSV).read()
        actual = set(bag(published_df, "position", f"{entity}_id", f"{entity}_name"))
        assert actual == {(1, expected_ids[0], name), (2, expected_ids[1], name)}


def test_basket_analysis_deduplicates_products_and_counts_single_product_baskets(
    spark, source
):
    basket_items = [(1, 1), (1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1), (4, 4)]
    source_dir = source(
        sales_order_item_flat=[
            sale(n, order_id=o, product_id=p) for n, (o, p) in enumerate(basket_items)
        ]
    )
    [pair] = bag(products.products_bought_together(spark, source_dir))
    assert pair == pytest.approx((1, 2, 2, 3, 2, 0.5, 2 / 3, 1.0, 4 / 3))


def test_orphaned_item_reports_first_matching_reason(spark, source):
    source_dir = source(
        raw_customer=[customer(1)],
        raw_salesorder=[
            order(1),
            order(3, order_total=None),
            order(4, 9, order_number="N1"),
            order(5, 9),
        ],
        raw_salesorderitem=[
            *(item(n, n) for n in range(1, 6)),
            item(2, 2),
            item(None, 2),
            item(7, None),
        ],
        sales_order_item_flat=[sale(3)],
    )
    assert set(bag(reports.dq_stranded_items(spark, source_dir))) == {
        (2, "not_landed", 3, 1, False),
        (3, "invalid", 1, 1, True),
        (4, "lost_number", 1, 1, False),
        (5, "no_customer", 1, 1, False),
    }
