"""Tests for the analysis job and edge cases of the exact analyses."""

from datetime import timedelta

import pytest

from tests.comparing import (
    assert_matches_sql,
    bag,
    collect_as_map,
    collect_as_dicts,
    values,
)
from tests.shop import AFTER, BEFORE, DURING, sale
from tillhouse.analytics import (
    distributions,
    expected_sql,
    features,
    orders,
    products,
    regression,
    rfm,
)
from tillhouse.analytics.analysis import analysis_job
from tillhouse.analytics.sales import SUMMARY_TABLE
from tillhouse.quality.counting import DataQualityError
from tillhouse.sources.inputs import read_mart


@pytest.fixture
def mart(source):
    """Return a factory that writes the given sales as the mart table in a new source directory."""
    return lambda *sales: source(sales_order_item_flat=list(sales))


def test_invalid_mart_publishes_nothing_and_reports_all_violations(
    spark, mart, warehouse, caplog
):
    source_dir = mart(sale(1), sale(2, customer_email="nobody", item_price=-1.0))
    assert bag(analysis_job(spark, source_dir, warehouse.root)) == {
        ("invalid_rows", 1, None, None): 1
    }
    assert "customer_email_invalid" in caplog.text
    assert "item_price_negative" in caplog.text
    assert not warehouse.table(SUMMARY_TABLE).exists()
    with pytest.raises(DataQualityError):
        analysis_job(spark, source_dir, warehouse.root, strict=True)


def test_analysis_rerun_overwrites_all_outputs(spark, mart, warehouse):
    source_dir = mart(sale(1), sale(2, order_created_at=AFTER, item_unit_total=2.5))
    analysis_job(spark, source_dir, warehouse.root)
    totals_df = analysis_job(spark, source_dir, warehouse.root, since=DURING.date())
    assert bag(totals_df, "n_rows", "total_sales") == {(1, 2.5): 5, (0, None): 1}
    assert bag(warehouse.table(SUMMARY_TABLE).read()) == {("2021-07", 2.5, 1, 1): 1}


def test_rfm_ties_share_a_score_and_reduce_score_levels(spark, mart):
    order_dates = {n: BEFORE + timedelta(days=n) for n in range(1, 6)}
    sales = [
        sale(n, customer_id=n, item_unit_total=n / 10, order_created_at=day)
        for n, day in order_dates.items()
    ]
    scores_df = rfm.customer_rfm(spark, mart(*sales))
    assert collect_as_map(scores_df, "rfm_score", "segment") == {
        111: "Needs Attention",
        212: "Potential Loyalist",
        313: "Potential Loyalist",
        414: "Loyal Customers",
        515: "Champions",
    }
    assert collect_as_map(scores_df, "customer_id", "recency_days") == {
        n: 5 - n for n in range(1, 6)
    }


def test_gender_encoding_uses_only_observed_categories(spark, mart):
    features_df = features.mart_features(
        spark, mart(sale(1, customer_gender="Male"), sale(2, customer_gender=None))
    )
    assert set(bag(features_df, "item_id", "gender_encoded", "high_value_item")) == {
        (1, 0, False),
        (2, 1, False),
    }


def test_histogram_range_is_padded_around_constant_values(spark, mart):
    histogram_df = distributions.top_totals_histogram(spark, mart(sale(1), sale(2)))
    assert values(histogram_df, "bin_start")[0] == 9.5
    assert values(histogram_df, "bin_end")[-1] == 10.5
    assert collect_as_map(
        histogram_df.filter("n_values > 0"), "bin_no", "n_values"
    ) == {25: 2}


def test_price_at_iqr_fence_is_not_an_outlier(spark, mart):
    source_dir = mart(
        *[
            sale(n, item_price=price)
            for n, price in enumerate((0.69, 1.0, 1.1, 1.2, 1.5))
        ]
    )
    (stats,) = collect_as_dicts(distributions.top_prices_boxplot(spark, source_dir))
    assert (
        stats["low_whisker"],
        stats["high_whisker"],
        stats["n_low_outliers"],
        stats["n_high_outliers"],
    ) == (1.0, 1.5, 1, 0)


def test_regression_has_zero_error_for_perfect_fit_and_is_empty_for_constant_price(
    spark, mart
):
    perfect_fit_dir = mart(
        *[
            sale(n, item_price=n / 10, item_unit_total=(3 * n + 1) / 10)
            for n in range(1, 8)
        ]
    )
    fit_df = regression.price_total_regression(spark, perfect_fit_dir)
    assert set(bag(fit_df, "coefficient", "std_error", "t_value", "r_squared")) == {
        (0.1, 0, None, 1),
        (3, 0, None, 1),
    }
    assert regression.regression_diagnostics(spark, perfect_fit_dir).isEmpty()
    constant_price_dir = mart(*[sale(n, item_unit_total=float(n)) for n in range(5)])
    assert regression.price_total_regression(spark, constant_price_dir).isEmpty()
    assert regression.regression_line(spark, constant_price_dir).isEmpty()


def test_unnesting_order_lines_restores_mart_rows(spark, unruly_dir):
    unnested_df = orders.unnest_lines(orders.order_line_arrays(spark, unruly_dir))
    columns = ("order_id", *orders.LINE_FIELDS)
    assert bag(unnested_df, *columns) == bag(read_mart(spark, unruly_dir), *columns)


@pytest.mark.parametrize("tables", ["sample_dir", "unruly_dir", "empty_dir"])
def test_top_products_match_sql_and_have_wrapped_labels(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    ranked_df = products.top_products(spark, source_dir)
    assert_matches_sql(
        ranked_df.drop("product_label"),
        source_dir,
        expected_sql.UNLABELLED_TOP_PRODUCTS,
    )
    for row in collect_as_dicts(ranked_df):
        *name_lines, id_line = row["product_label"].split("\n")
        assert id_line == f"(ID: {row['product_id']})"
        assert "".join("".join(name_lines).split()) == "".join(
            row["product_name"].split()
        )
        assert max(map(len, name_lines)) <= 25
