"""Tests for the data profiling report, using pandas on the same rows as the reference."""

import numpy as np
import pandas as pd
import pytest

from tests.comparing import bag, run_duckdb_query
from tillhouse.analytics.measures import MEASURES
from tillhouse.analytics.report import (
    HISTOGRAM_BINS,
    PERCENTILES,
    profile_report,
    profile_table,
)
from tillhouse.operators.frames import create_local_df


def collect_metrics(report_df) -> dict[tuple, float]:
    """Return report values keyed by (section, column, label, metric), asserting that each key is unique."""
    rows = list(bag(report_df).elements())
    metrics = {row[:-1]: row[-1] for row in rows}
    assert len(metrics) == len(rows)
    return metrics


@pytest.fixture(scope="module")
def figures(spark, unruly_dir) -> dict[tuple, float]:
    return collect_metrics(profile_report(spark, unruly_dir))


@pytest.fixture(scope="module")
def mart(unruly_dir) -> pd.DataFrame:
    return run_duckdb_query(unruly_dir, "FROM sales_order_item_flat").to_pandas()


def test_overview_and_missing_value_patterns(figures, mart):
    overview = {
        metric: value
        for (section, _, _, metric), value in figures.items()
        if section == "table"
    }
    assert overview == {"n_rows": len(mart), "n_columns": 25, "n_duplicate_rows": 0}
    patterns = {
        label: value
        for (section, _, label, _), value in figures.items()
        if section == "missing_pattern"
    }
    assert patterns == {
        "": mart.customer_gender.count(),
        "customer_gender": mart.customer_gender.isna().sum(),
    }


@pytest.mark.parametrize("name", MEASURES)
def test_distributions_and_histograms(figures, mart, name):
    values = mart[name].to_numpy(float)
    z_scores = (values - values.mean()) / values.std()
    expected = {
        "std": values.std(ddof=1),
        "skewness": np.mean(z_scores**3),
        "kurtosis": np.mean(z_scores**4) - 3,
        **{
            f"p{percentile}": np.percentile(values, percentile)
            for percentile in PERCENTILES
        },
    }
    assert {
        metric: figures["distribution", name, None, metric] for metric in expected
    } == pytest.approx(expected)
    bin_counts = [
        figures.get(("histogram", name, str(bin_index), "n_rows"), 0)
        for bin_index in range(HISTOGRAM_BINS)
    ]
    assert bin_counts == list(np.histogram(values, HISTOGRAM_BINS)[0])


def test_timestamps_are_reported_in_epoch_microseconds(figures, mart):
    assert (
        figures["distribution", "order_created_at", None, "p50"]
        == mart.order_created_at.median().timestamp() * 1e6
    )


def test_text_statistics(figures, mart):
    characters = "".join(mart.product_name)
    assert figures["text", "product_name", None, "n_letters"] == sum(
        map(str.isalpha, characters)
    )
    assert figures["text", "product_name", None, "n_non_ascii"] == sum(
        not c.isascii() for c in characters
    )
    assert figures["top_word", "product_name", "velvet", "n_uses"] == characters.count(
        "Velvet"
    )
    assert (
        figures["top_value", "product_name", "Scarf", "n_rows"]
        == (mart.product_name == "Scarf").sum()
    )


def test_associations_cover_all_column_pairs(figures, mart):
    assert sum(metric.startswith("cramers_v") for *_, metric in figures) == 25 * 24 / 2
    pearson_r = figures["association", "item_price", "item_unit_total", "pearson_r"]
    assert pearson_r == pytest.approx(mart.item_price.corr(mart.item_unit_total))
    assert figures[
        "alert", "customer_gender", "gender_encoded", "high_association"
    ] == pytest.approx(1)


def test_associations_use_all_string_values_and_label_binned_numeric_columns(spark):
    rows = [
        (f"buyer{n % 300}@shop{n % 60}.example", f"shop{n % 60}.example", n)
        for n in range(900)
    ]
    metrics = collect_metrics(
        profile_table(
            create_local_df(spark, rows, "email string, domain string, number int")
        )
    )
    assert metrics["alert", "email", "domain", "high_association"] == pytest.approx(1)
    metric_names = {key[1:3]: key[3] for key in metrics if key[0] == "association"}
    assert (metric_names["email", "domain"], metric_names["email", "number"]) == (
        "cramers_v",
        "cramers_v_by_decile",
    )


def test_alerts_flag_known_data_quality_issues(spark):
    df = create_local_df(
        spark,
        [(0, "a", None)] * 3 + [(1, "a", "x")],
        "number int, flat string, sparse string",
    )
    alerts = {
        (key[1], key[3]): value
        for key, value in collect_metrics(profile_table(df)).items()
        if key[0] == "alert"
    }
    expected = {
        (None, "duplicate_rows"): 2,
        ("flat", "constant"): 1,
        ("sparse", "missing"): 0.75,
        ("number", "zeros"): 0.75,
    }
    assert expected.items() <= alerts.items()


def test_empty_mart_reports_zero_counts(spark, empty_dir):
    metrics = collect_metrics(profile_report(spark, empty_dir))
    assert {key: value for key, value in metrics.items() if value} == {
        ("table", None, None, "n_columns"): 25
    }
