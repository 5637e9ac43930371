"""Tests for analyses with no SQL equivalent, checked against NumPy and pandas results on the same data."""

import math
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from tests.comparing import collect_as_map, collect_as_dicts, run_duckdb_query, values
from tests.shop import sale, utc
from tillhouse.analytics import distributions, forecast, regression, rfm, sketches
from tillhouse.analytics.expected_sql import MART_ROWS
from tillhouse.analytics.measures import MEASURES
from tillhouse.schemas import MART

PARAMETER_GRID = np.array(list(product(np.arange(-9, 10) / 10, repeat=2))).T


@pytest.fixture(params=["sample_dir", "unruly_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def mart(folder) -> pd.DataFrame:
    return run_duckdb_query(folder, f"FROM {MART_ROWS}").to_pandas()


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_numeric_density_matches_gaussian_kde(spark, folder, mart):
    curves = table(distributions.numeric_density(spark, folder)).sort_values("point_no")
    assert set(curves.column_name) == set(MEASURES)
    for name, curve in curves.groupby("column_name"):
        observations = mart[name].to_numpy(float)
        h = observations.std(ddof=1) * len(observations) ** -0.2
        x = np.linspace(observations.min() - 3 * h, observations.max() + 3 * h, 200)
        expected = np.exp(-0.5 * ((x[:, None] - observations) / h) ** 2).mean(
            axis=1
        ) / (h * math.sqrt(2 * math.pi))
        np.testing.assert_allclose(curve.bandwidth, h)
        np.testing.assert_allclose(curve.x, x, atol=1e-9)
        np.testing.assert_allclose(curve.density, expected, atol=0.001 * expected.max())


def test_sample_matches_mart_distribution(spark, folder, mart):
    sample = table(distributions.mart_sample(spark, folder))
    assert (
        len(sample.merge(mart, on=["item_id", "order_id", *MEASURES]))
        == len(sample)
        == min(len(mart), 1000)
    )
    for name in ("item_id", "customer_id", "product_id", *MEASURES):
        ecdfs = [
            np.searchsorted(np.sort(pdf[name]), mart[name], "right") / len(pdf)
            for pdf in (sample, mart)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.08


def test_correlations(spark, folder, mart):
    matrix = table(regression.correlation_matrix(spark, folder))
    r, p = (
        matrix.pivot(index="column_a", columns="column_b", values=name)
        for name in ("r", "p_value")
    )
    np.testing.assert_allclose(r, mart[list(r.columns)].corr(), atol=1e-12)
    z = np.arctanh(np.minimum(np.abs(r.to_numpy()), 1 - 1e-16)) * math.sqrt(
        len(mart) - 3
    )
    np.testing.assert_allclose(p, np.vectorize(math.erfc)(z / math.sqrt(2)), atol=1e-3)


def test_correlation_is_null_for_constant_column_and_p_value_is_null_for_two_rows(
    spark, source
):
    folder = source(
        sales_order_item_flat=[sale(1), sale(2, item_price=0.1, item_qty_order=3)]
    )
    price_corr_df = regression.correlation_matrix(spark, folder).where(
        "column_a = 'item_price'"
    )
    assert collect_as_map(price_corr_df.dropna(subset="r"), "column_b", "r") == {
        "item_price": 1,
        "item_qty_order": -1,
    }
    assert values(price_corr_df, "p_value") == [None] * 5


def test_regression_diagnostics(spark, folder, mart):
    x = mart.item_price.to_numpy()
    y = mart.item_unit_total.to_numpy()
    n = len(mart)
    residuals = y - np.polyval(np.polyfit(x, y, 1), x)
    variance = np.mean(residuals**2)
    skewness = np.mean(residuals**3) / variance**1.5
    kurtosis = np.mean(residuals**4) / variance**2
    log_likelihood = np.sum(
        -(residuals**2) / (2 * variance) - math.log(2 * math.pi * variance) / 2
    )
    expected = {
        "adj_r_squared": 1 - variance / y.var() * (n - 1) / (n - 2),
        "f_value": (y.var() - variance) / variance * (n - 2),
        "log_likelihood": log_likelihood,
        "aic": 4 - 2 * log_likelihood,
        "bic": 2 * math.log(n) - 2 * log_likelihood,
        "skewness": skewness,
        "kurtosis": kurtosis,
        "jarque_bera": n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4),
    }
    assert collect_as_dicts(
        regression.regression_diagnostics(spark, folder).select(*expected)
    ) == [pytest.approx(expected)]


def test_approximate_distinct_counts(spark, folder, mart):
    periods = {f"{month:%Y-%m}": pdf for month, pdf in mart.groupby("month_start")} | {
        "all": mart
    }
    estimates = collect_as_dicts(sketches.approx_monthly_distincts(spark, folder))
    assert sorted(row["period"] for row in estimates) == sorted(periods)
    for row in estimates:
        assert row["n_rows"] == len(periods[row["period"]])
        for entity in ("order", "customer", "product"):
            assert row[f"n_{entity}s"] == pytest.approx(
                periods[row["period"]][f"{entity}_id"].nunique(), rel=0.05, abs=2
            )


def test_approximate_quantiles(spark, folder, mart):
    estimates = collect_as_dicts(sketches.approx_quantiles(spark, folder))
    assert len(estimates) == 45
    for row in estimates:
        observations = mart[row["column_name"]]
        probability = row["percent"] / 100
        assert row["n"] == len(observations)
        assert (observations == row["value"]).any()
        assert (observations < row["value"]).sum() <= (probability + 0.001) * len(
            observations
        ) + 1
        assert (observations <= row["value"]).sum() >= (probability - 0.001) * len(
            observations
        ) - 1


def test_approximate_frequent_keys(spark, folder, mart):
    frequent_df = sketches.approx_frequent_keys(spark, folder)
    for name in ("product_id", "customer_id", "email_domain"):
        exact = mart[name].astype(str).value_counts()
        estimates = collect_as_map(
            frequent_df.where(frequent_df.key_name == name), "key_value", "n_rows"
        )
        assert set(exact[exact >= 0.01 * len(mart)].index) <= set(estimates)
        assert set(estimates) <= set(exact[exact >= 0.005 * len(mart)].index)
        assert all(
            abs(exact[value] - estimate) <= 0.005 * len(mart)
            for value, estimate in estimates.items()
        )


def test_sketches_stay_within_error_bounds_on_large_input(spark, tmp_path):
    n, row_id = 600_000, col("id")
    product_id = (
        when(row_id % 3 == 0, -1)
        .when(row_id < 0.015 * n, -2)
        .when(row_id > 0.993 * n, -3)
        .otherwise(row_id)
    )
    overrides = {
        "item_id": row_id,
        "order_id": row_id,
        "product_id": product_id,
        "item_price": row_id / 100,
    }
    columns = {name: lit(value) for name, value in sale(0).items()} | overrides
    df = spark.range(0, n, 1, 12).select(
        *[columns[f.name].cast(f.dataType).alias(f.name) for f in MART]
    )
    df.write.parquet(str(tmp_path / "sales_order_item_flat.parquet"))

    quantiles_df = sketches.approx_quantiles(spark, str(tmp_path)).where(
        "column_name = 'item_price'"
    )
    ranks = {
        percent: value * 100
        for percent, value in collect_as_map(quantiles_df, "percent", "value").items()
    }
    assert ranks == pytest.approx(
        {percent: percent * n / 100 for percent in sketches.PERCENTILES}, abs=0.001 * n
    )
    products_df = sketches.approx_frequent_keys(spark, str(tmp_path)).where(
        "key_name = 'product_id'"
    )
    assert collect_as_map(products_df, "key_value", "n_rows") == pytest.approx(
        {"-1": n / 3, "-2": n / 100}, abs=0.005 * n
    )
    order_counts = collect_as_map(
        sketches.approx_monthly_distincts(spark, str(tmp_path)), "period", "n_orders"
    )
    assert order_counts["all"] == pytest.approx(n, rel=0.05)


def test_clusters_converge_with_inertia_no_worse_than_spend_quintiles(
    spark, folder, mart
):
    customers = (
        table(rfm.rfm_clusters(spark, folder))
        .sort_values(["monetary", "customer_id"])
        .set_index("customer_id")
    )
    expected_rfm = mart.groupby("customer_id").agg(
        {"order_date": "max", "order_id": "nunique", "cents": "sum"}
    )
    expected_rfm["order_date"] = [
        (mart.order_date.max() - day).days for day in expected_rfm.order_date
    ]
    features = customers[["recency_days", "frequency", "monetary"]].to_numpy(float)
    np.testing.assert_allclose(
        features, expected_rfm.loc[customers.index] / [1, 1, 100]
    )

    log_features = np.log1p(features)
    cluster_ids = customers.cluster.to_numpy()
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def compute_sq_distances(labels: np.ndarray) -> np.ndarray:
        return (
            (points[:, None] - [points[labels == n].mean(axis=0) for n in range(5)])
            ** 2
        ).sum(axis=2)

    idx = np.arange(len(points))
    quintiles = idx * 5 // len(points)
    assert set(cluster_ids) == set(range(5))
    assert (
        np.mean(compute_sq_distances(cluster_ids).argmin(axis=1) == cluster_ids) >= 0.99
    )
    assert (
        compute_sq_distances(cluster_ids)[idx, cluster_ids].sum()
        <= compute_sq_distances(quintiles)[idx, quintiles].sum()
    )


def test_clusters_do_not_depend_on_partitioning(spark, sample_dir, settings):
    baseline = collect_as_map(
        rfm.rfm_clusters(spark, sample_dir), "customer_id", "cluster"
    )
    settings(
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"}
    )
    assert (
        collect_as_map(rfm.rfm_clusters(spark, sample_dir), "customer_id", "cluster")
        == baseline
    )


def compute_residuals(series: np.ndarray, mu: float, phi, theta) -> np.ndarray:
    """Return weekly ARMA(1, 1) residuals. Pass arrays for ``phi`` and ``theta`` to evaluate multiple models."""
    residuals, previous = [0], mu
    for value in series:
        residuals.append(value - mu - phi * (previous - mu) - theta * residuals[-1])
        previous = value
    return np.array(residuals[1:])


def assert_forecast_matches_model(
    forecast_pdf: pd.DataFrame, series: np.ndarray, last_week, is_fitted: bool
) -> None:
    forecast_pdf = forecast_pdf.sort_values("step")
    ((n_weeks, mu, phi, theta),) = (
        forecast_pdf[["n_weeks", "mu", "phi", "theta"]].drop_duplicates().to_numpy()
    )
    assert (n_weeks, mu) == (len(series), pytest.approx(series.mean()))
    assert list(forecast_pdf.week_start) == [
        last_week + timedelta(weeks=step) for step in range(1, 9)
    ]
    assert abs(phi) < 1
    assert abs(theta) <= 1
    residuals = compute_residuals(series, mu, phi, theta)
    if is_fitted:
        assert (residuals**2).sum() <= (
            compute_residuals(series, series.mean(), *PARAMETER_GRID) ** 2
        ).sum(axis=0).min() * (1 + 1e-9)
    else:
        assert phi == theta == 0
    expected = mu + (
        phi * (series[-1] - mu) + theta * residuals[-1]
    ) * phi ** np.arange(8)
    np.testing.assert_allclose(forecast_pdf.forecast, expected, atol=1e-6)


def test_weekly_sales_forecast_fits_at_least_as_well_as_grid_search(
    spark, folder, mart
):
    series = mart.groupby("monday").cents.sum().to_numpy() / 100
    assert_forecast_matches_model(
        table(forecast.weekly_sales_forecast(spark, folder)),
        series,
        mart.monday.max(),
        True,
    )


def test_forecast_diagnostics(spark, folder, mart):
    (actual,) = collect_as_dicts(forecast.weekly_forecast_diagnostics(spark, folder))
    series = mart.groupby("monday").cents.sum().to_numpy() / 100
    residuals = compute_residuals(series, series.mean(), actual["phi"], actual["theta"])
    n = len(series)
    variance = np.mean(residuals**2)
    standardised = (residuals - residuals.mean()) / residuals.std()
    autocorrelation = residuals[1:] @ residuals[:-1] / (residuals @ residuals)
    expected = {
        "n_weeks": n,
        "residual_std": math.sqrt(variance),
        "aic": 8 + np.sum(residuals**2 / variance + math.log(2 * math.pi * variance)),
        "ljung_box": n * (n + 2) * autocorrelation**2 / (n - 1),
        "skewness": np.mean(standardised**3),
        "kurtosis": np.mean(standardised**4),
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_single_week_gives_constant_forecast_and_no_diagnostics(spark, source):
    folder = source(sales_order_item_flat=[sale(1)])
    assert values(forecast.weekly_sales_forecast(spark, folder), "forecast") == [10] * 8
    assert forecast.weekly_forecast_diagnostics(spark, folder).collect() == []


def test_each_product_forecast_fits_at_least_as_well_as_grid_search(
    spark, folder, mart
):
    forecasts = dict(
        iter(
            table(forecast.product_sales_forecast(spark, folder)).groupby("product_id")
        )
    )
    last_week = mart.monday.max()
    assert set(forecasts) == set(mart.product_id)
    assert forecasts[1].phi.any()
    for product_id, product_sales in mart.groupby("product_id"):
        weeks_ago = np.array(
            [(last_week - week_start).days // 7 for week_start in product_sales.monday]
        )
        series = np.bincount(weeks_ago, product_sales.cents)[::-1] / 100
        assert_forecast_matches_model(
            forecasts[product_id], series, last_week, len(set(weeks_ago)) >= 26
        )


def test_forecasts_outperform_mean_baseline_on_holdout_week(spark, source):
    noise = np.random.default_rng(0).normal(0, 10, (60, 201))
    deviations = np.zeros_like(noise)
    for week in range(1, 201):
        deviations[:, week] = (
            0.8 * deviations[:, week - 1] + noise[:, week] + 0.3 * noise[:, week - 1]
        )
    revenue = (500 + deviations).round(2)
    first_monday = utc("2017-01-02")
    sales = [
        sale(
            n,
            product_id=product_id,
            order_created_at=first_monday + timedelta(weeks=week),
            item_unit_total=total,
        )
        for n, ((product_id, week), total) in enumerate(np.ndenumerate(revenue[:, :-1]))
    ]
    forecasts = table(
        forecast.product_sales_forecast(
            spark, source(sales_order_item_flat=sales), weeks=1
        )
    )
    holdout = revenue[forecasts.product_id, -1]
    assert (forecasts.phi.mean(), forecasts.theta.mean()) == pytest.approx(
        (0.8, 0.3), abs=0.05
    )
    assert np.mean((forecasts.forecast - holdout) ** 2) < 0.5 * np.mean(
        (forecasts.mu - holdout) ** 2
    )


@pytest.mark.parametrize(
    "analysis",
    [
        distributions.numeric_density,
        distributions.mart_sample,
        regression.regression_diagnostics,
        sketches.approx_quantiles,
        sketches.approx_frequent_keys,
        rfm.rfm_clusters,
        forecast.weekly_sales_forecast,
        forecast.weekly_forecast_diagnostics,
        forecast.product_sales_forecast,
    ],
)
def test_empty_mart_returns_empty_result_with_same_schema(
    spark, empty_dir, unruly_dir, analysis
):
    result_df = analysis(spark, empty_dir)
    assert result_df.collect() == []
    assert result_df.dtypes == analysis(spark, unruly_dir).dtypes


def test_empty_mart_returns_zero_counts_and_null_correlations(spark, empty_dir):
    assert sketches.approx_monthly_distincts(spark, empty_dir).collect() == [
        ("all", 0, 0, 0, 0)
    ]
    assert values(regression.correlation_matrix(spark, empty_dir), "r") == [None] * 25
