"""Correlation and regression analysis of the mart's measures.

A single scan aggregates the mart to one row of exact sums, from which statistics are computed on the driver.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import product, starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillhouse.analytics.measures import MEASURES, to_scaled_integer
from tillhouse.functions.money import CENTS_PER_UNIT
from tillhouse.operators.frames import create_local_df, alias_columns
from tillhouse.operators.moments import (
    critical_t,
    exact_moments,
    normality_stats,
    t_test,
    two_sided_p_value,
)
from tillhouse.operators.series import evenly_spaced
from tillhouse.sources.inputs import read_mart

PRICE, TOTAL = "item_price", "item_unit_total"
MIN_P_VALUE = 1e-300
SIGNIFICANCE_LEVEL = 0.05
N_COEFFICIENTS = 2
FIT_METRICS = ("adj_r_squared", "f_value", "f_p_value", "log_likelihood", "aic", "bic")


def zero_p_value_on_underflow(p_value: float) -> float:
    """Return the p-value, or 0 if it is too small to represent reliably as a double."""
    return p_value if p_value >= MIN_P_VALUE else 0.0


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the five measures, with two-sided p-values."""
    moments = exact_moments(
        read_mart(spark, source_dir),
        {name: to_scaled_integer(name) for name in MEASURES},
    )

    def correlate(col_a: str, col_b: str) -> tuple[float | None, float | None]:
        r_squared = moments.r_squared(col_a, col_b)
        if r_squared is None:
            return None, None
        r = math.copysign(math.sqrt(r_squared), moments.scatter(col_a, col_b))
        if moments.n < 3:
            return r, None
        return r, zero_p_value_on_underflow(two_sided_p_value(r_squared, moments.n - 2))

    rows = [
        (*pair, moments.n, *correlate(*pair)) for pair in product(MEASURES, repeat=2)
    ]
    return create_local_df(
        spark,
        rows,
        "column_a string, column_b string, n bigint, r double, p_value double",
    )


@dataclass(frozen=True)
class PriceFit:
    """Ordinary least squares (OLS) fit of item total on item price, stored as exact fractions in currency units."""

    n: int
    intercept: Fraction
    slope: Fraction
    r_squared: Fraction | None
    residual_squares: Fraction
    mean_price: Fraction
    price_squares: Fraction
    price_range: tuple[float, float]

    def terms(self) -> list[tuple[str, Fraction, Fraction]]:
        """Return each term's name, coefficient and coefficient variance. Requires at least three observations."""
        residual_var = self.residual_squares / (self.n - N_COEFFICIENTS)
        return [
            (
                "const",
                self.intercept,
                residual_var
                * (Fraction(1, self.n) + self.mean_price**2 / self.price_squares),
            ),
            (PRICE, self.slope, residual_var / self.price_squares),
        ]


def fit_total_on_price(mart: DataFrame) -> PriceFit | None:
    """Regress item total on price over all rows, unweighted; return ``None`` with fewer than two distinct prices."""
    moments = exact_moments(
        mart, {name: to_scaled_integer(name) for name in (PRICE, TOTAL)}
    )
    if not moments.scatter(PRICE, PRICE):
        return None
    slope = moments.scatter(PRICE, TOTAL) / moments.scatter(PRICE, PRICE)
    residual_sum_squares = moments.scatter(TOTAL, TOTAL) - slope * moments.scatter(
        PRICE, TOTAL
    )
    return PriceFit(
        n=moments.n,
        intercept=(moments.mean(TOTAL) - slope * moments.mean(PRICE)) / CENTS_PER_UNIT,
        slope=slope,
        r_squared=moments.r_squared(PRICE, TOTAL),
        residual_squares=residual_sum_squares / CENTS_PER_UNIT**2,
        mean_price=moments.mean(PRICE) / CENTS_PER_UNIT,
        price_squares=moments.scatter(PRICE, PRICE) / CENTS_PER_UNIT**2,
        price_range=(
            moments.lowest[PRICE] / CENTS_PER_UNIT,
            moments.highest[PRICE] / CENTS_PER_UNIT,
        ),
    )


def price_total_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress item total on item price by OLS and return coefficients, standard errors and goodness of fit."""
    schema = (
        "term string, coefficient double, std_error double, t_value double, "
        "n bigint, r_squared double, residual_std double"
    )
    fit = fit_total_on_price(read_mart(spark, source_dir))
    if fit is None or fit.n < 3:
        return create_local_df(spark, [], schema)
    residual_std = math.sqrt(fit.residual_squares / (fit.n - N_COEFFICIENTS))
    metrics = (
        fit.n,
        None if fit.r_squared is None else float(fit.r_squared),
        residual_std,
    )

    def build_row(name: str, coefficient: Fraction, variance: Fraction) -> tuple:
        std_error = math.sqrt(variance)
        return (
            name,
            float(coefficient),
            std_error,
            float(coefficient) / std_error if std_error else None,
            *metrics,
        )

    return create_local_df(spark, starmap(build_row, fit.terms()), schema)


def regression_coefficient_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a t-test against zero for both price regression coefficients and compute 95% confidence intervals.

    For a perfect fit, the p-values are null and the intervals have zero width.
    """
    schema = (
        "term string, coefficient double, std_error double, df_residual bigint, "
        "p_value double, ci_low double, ci_high double"
    )
    fit = fit_total_on_price(read_mart(spark, source_dir))
    if fit is None or fit.n < 3:
        return create_local_df(spark, [], schema)
    dof = fit.n - N_COEFFICIENTS
    t_critical = critical_t(SIGNIFICANCE_LEVEL, dof)

    def build_row(name: str, coefficient: Fraction, variance: Fraction) -> tuple:
        value = float(coefficient)
        std_error = math.sqrt(variance)
        p_value = (
            zero_p_value_on_underflow(t_test(coefficient**2 / variance, dof))
            if variance
            else None
        )
        return (
            name,
            value,
            std_error,
            dof,
            p_value,
            value - t_critical * std_error,
            value + t_critical * std_error,
        )

    return create_local_df(spark, starmap(build_row, fit.terms()), schema)


def regression_line(
    spark: SparkSession, source_dir: str, *, points: int = 100
) -> DataFrame:
    """Predict item totals from the fitted line at evenly spaced prices across the observed range."""
    fit = fit_total_on_price(read_mart(spark, source_dir))
    if fit is None:
        return create_local_df(
            spark, [], "point_no int, item_price double, predicted_total double"
        )
    price = evenly_spaced(*map(lit, fit.price_range), col("id"), points)
    return spark.range(0, points, numPartitions=1).select(
        col("id").cast("int").alias("point_no"),
        price.alias(PRICE),
        (float(fit.intercept) + float(fit.slope) * price).alias("predicted_total"),
    )


def _compute_fit_metrics(fit: PriceFit) -> list[float]:
    log_likelihood = (
        -fit.n / 2 * (math.log(2 * math.pi * fit.residual_squares / fit.n) + 1)
    )
    return [
        float(1 - (1 - fit.r_squared) * (fit.n - 1) / (fit.n - 2)),
        float(fit.r_squared / (1 - fit.r_squared) * (fit.n - 2)),
        two_sided_p_value(fit.r_squared, fit.n - 2),
        log_likelihood,
        2 * N_COEFFICIENTS - 2 * log_likelihood,
        math.log(fit.n) * N_COEFFICIENTS - 2 * log_likelihood,
    ]


def regression_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the price regression's F-test, information criteria and residual normality statistics.

    The result is empty if the model cannot be fitted or all residuals are zero.
    """
    mart = read_mart(spark, source_dir)
    fit = fit_total_on_price(mart)
    if fit is None or not fit.residual_squares:
        mart, residual, metrics = (
            mart.filter(lit(False)),
            lit(0.0),
            [None] * len(FIT_METRICS),
        )
    else:
        residual, metrics = col(TOTAL) - float(fit.intercept) - float(fit.slope) * col(
            PRICE
        ), _compute_fit_metrics(fit)
    metric_cols = {
        name: lit(value).cast("double")
        for name, value in zip(FIT_METRICS, metrics, strict=True)
    }
    return mart.agg(
        *alias_columns({"n": count("*")} | metric_cols | normality_stats(residual))
    ).filter(col("n") > 0)
