"""ARMA(1,1) forecasts of total and per-product weekly sales."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    element_at,
    explode,
    inline,
    lit,
    log,
    reverse,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from tillhouse.analytics.measures import order_date
from tillhouse.analytics.regression import zero_p_value_on_underflow
from tillhouse.analytics.sales import aggregate_weekly_cents
from tillhouse.functions.dates import week_start
from tillhouse.functions.money import CENTS_PER_UNIT, from_cents
from tillhouse.operators.arma import fit_arma, log_likelihood_gradients
from tillhouse.operators.frames import create_local_df, alias_columns
from tillhouse.operators.moments import normality_stats
from tillhouse.sources.inputs import read_mart

HORIZON_WEEKS = 8

# Products with fewer weeks of sales have too little history to fit and fall back to a mean forecast.
MIN_ACTIVE_WEEKS = 26

# Mean, phi, theta and residual variance.
MODEL_PARAMETERS = 4

# Standard normal critical value for a two-sided 95% confidence interval.
Z_SCORE_95 = 1.959964

# The information matrix, scaled to a unit diagonal, is treated as singular (the parameters are not
# identifiable) if its determinant is at most this value.
SINGULARITY_TOLERANCE = 1e-10


def _series_point(age: Column, cents: Column) -> Column:
    return struct(age.cast("int").alias("age"), cents.cast("double").alias("value"))


def _forecast(series_df: DataFrame, horizon: int, *key_cols: str) -> DataFrame:
    steps_df = fit_arma(series_df).withColumn(
        "step", explode(sequence(lit(1), lit(horizon)))
    )
    forecast_cents = col("mu") + col("next_deviation") * F.pow("phi", col("step") - 1)
    return steps_df.select(
        *key_cols,
        "step",
        date_add("last_week", 7 * col("step")).alias("week_start"),
        col("length").alias("n_weeks"),
        from_cents(forecast_cents).alias("forecast"),
        from_cents(col("mu")).alias("mu"),
        "phi",
        "theta",
    )


def _build_total_sales_series(mart: DataFrame) -> DataFrame:
    history_df = aggregate_weekly_cents(mart).agg(
        F.max("order_week_start").alias("last_week"),
        count("*").cast("int").alias("length"),
        try_divide(F.sum("cents"), count("*")).alias("mu"),
        sort_array(collect_list(struct("order_week_start", "cents")), asc=False).alias(
            "points"
        ),
    )
    points = transform("points", lambda week, age: _series_point(age, week["cents"]))
    return history_df.filter(col("length") > 0).withColumn("points", points)


def forecast_total_sales(mart: DataFrame, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Forecast total weekly sales, using only weeks that had orders."""
    return _forecast(_build_total_sales_series(mart), horizon)


def forecast_products(mart: DataFrame, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Forecast each product's revenue from all weeks since its first sale, treating missing weeks as 0.

    Sales are pre-aggregated by product and week, so series length does not grow with sales volume.
    """
    last_week = mart.agg(week_start(F.max(order_date()))).scalar()
    age = datediff("last_week", "order_week_start") / 7
    n_weeks = F.max(age) + 1
    series_df = (
        aggregate_weekly_cents(mart, "product_id")
        .withColumn("last_week", last_week)
        .groupBy("product_id", "last_week")
        .agg(
            n_weeks.cast("int").alias("length"),
            (F.sum("cents") / n_weeks).alias("mu"),
            when(
                count("*") >= MIN_ACTIVE_WEEKS,
                collect_list(_series_point(age, col("cents"))),
            ).alias("points"),
        )
    )
    return _forecast(series_df, horizon, "product_id")


def weekly_sales_forecast(
    spark: SparkSession, source_dir: str, *, weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Fit an ARMA(1,1) model with a mean term to total weekly sales and forecast the coming weeks."""
    return forecast_total_sales(read_mart(spark, source_dir), weeks)


def product_sales_forecast(
    spark: SparkSession, source_dir: str, *, weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Fit one ARMA(1,1) model per product and forecast each product's revenue for the coming weeks."""
    return forecast_products(read_mart(spark, source_dir), weeks)


def weekly_forecast_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the weekly sales model's information criteria and residual normality and autocorrelation statistics.

    A ``ljung_box`` above 3.84 indicates lag-1 residual autocorrelation at the 5% significance level.
    The result is empty if sales are constant.
    """

    def append_residual(acc: Column, week: Column) -> Column:
        deviation = week["value"] - col("mu")
        previous = element_at(acc, -1)
        residual = (
            deviation
            - col("phi") * previous["deviation"]
            - col("theta") * previous["residual"]
        )
        state = {
            "deviation": deviation,
            "residual": residual,
            "previous": previous["residual"],
        }
        return array_append(acc, struct(*alias_columns(state)))

    initial_state = array(
        struct(
            *alias_columns(
                dict.fromkeys(("deviation", "residual", "previous"), lit(0.0))
            )
        )
    )
    states = F.slice(
        aggregate(reverse("weeks"), initial_state, append_residual), 2, col("length")
    )
    model_df = fit_arma(
        _build_total_sales_series(read_mart(spark, source_dir)).withColumn(
            "weeks", col("points")
        )
    )
    residuals_df = model_df.select("phi", "theta", inline(states))

    n = count("*")
    sum_squares = F.sum(col("residual") * col("residual"))
    residual_std = from_cents(sqrt(sum_squares / n))
    log_likelihood = -n * (log(residual_std) + (math.log(2 * math.pi) + 1) / 2)
    autocorrelation = try_divide(F.sum(col("residual") * col("previous")), sum_squares)
    metrics = {
        "n_weeks": n,
        "residual_std": residual_std,
        "log_likelihood": log_likelihood,
        "aic": 2 * MODEL_PARAMETERS - 2 * log_likelihood,
        "bic": log(n) * MODEL_PARAMETERS - 2 * log_likelihood,
        "autocorrelation": autocorrelation,
        "ljung_box": try_divide(n * (n + 2) * autocorrelation * autocorrelation, n - 1),
        **normality_stats(col("residual")),
    }
    return (
        residuals_df.groupBy("phi", "theta")
        .agg(*alias_columns(metrics))
        .filter(col("residual_std") > 0)
    )


def _standard_errors(gradients: np.ndarray) -> list[float | None]:
    """Estimate standard errors from the outer product of gradients (OPG), normalised for scale invariance."""
    norms = np.linalg.norm(gradients, axis=0)
    if len(gradients) > MODEL_PARAMETERS and norms.all():
        information_matrix = (gradients / norms).T @ (gradients / norms)
        if np.linalg.det(information_matrix) > SINGULARITY_TOLERANCE:
            return (
                np.sqrt(np.linalg.inv(information_matrix).diagonal()) / norms
            ).tolist()
    return [None] * MODEL_PARAMETERS


def weekly_model_uncertainty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the weekly sales model's parameters with standard errors, p-values and 95% confidence intervals.

    Only point estimates are reported if the series is too short or degenerate. A single scan aggregates the mart
    to one row of weekly totals, and the rest is computed on the driver.
    """
    schema = (
        "parameter string, n_weeks int, estimate double, std_error double, "
        "z_value double, p_value double, ci_low double, ci_high double"
    )
    series_df = _build_total_sales_series(read_mart(spark, source_dir))
    model = fit_arma(series_df.withColumn("cents", reverse("points.value"))).first()
    if model is None:
        return create_local_df(spark, [], schema)
    variance, gradients = log_likelihood_gradients(
        (np.array(model.cents) - model.mu) / CENTS_PER_UNIT, model.phi, model.theta
    )
    estimates = {
        "mu": model.mu / CENTS_PER_UNIT,
        "phi": model.phi,
        "theta": model.theta,
        "sigma2": variance,
    }

    def build_row(name: str, std_error: float | None) -> tuple:
        value, stats = estimates[name], [None] * 4
        if std_error is not None:
            p_value = zero_p_value_on_underflow(
                math.erfc(abs(value / std_error) / math.sqrt(2))
            )
            stats = [
                value / std_error,
                p_value,
                value - Z_SCORE_95 * std_error,
                value + Z_SCORE_95 * std_error,
            ]
        return name, model.length, value, std_error, *stats

    return create_local_df(
        spark, map(build_row, estimates, _standard_errors(gradients)), schema
    )
