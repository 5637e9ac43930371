"""Fit a separate ARMA(1,1) model to each of a large number of short time series.

With deviations ``z`` from the mean, the residuals are ``e[t] = z[t] - phi z[t-1] - theta e[t-1]``. For a
fixed ``theta`` they are ``u[t] - phi u[t-1]``, where ``u[t] = z[t] - theta u[t-1]``, so the least-squares
``phi`` has a closed form and only ``theta`` needs a grid search. Each task vectorises the search over an Arrow
batch of series and all candidate values.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tillhouse.schemas import DOUBLE, extend_schema

# Pickle this module by value so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PHI = 0.99

# Grid search theta in steps of 0.1, then 0.01 around the best value. Steps are sorted so the smallest wins ties.
_STEP_SIZES = (0.1, 0.01)
_STEPS = np.array(sorted(range(-10, 11), key=abs))
_SERIES_BATCH_SIZE = 1024


def _fit_phi(
    deviations: np.ndarray, theta: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the least-squares phi, residual sum of squares and last residual per series and candidate theta."""
    current, previous, cross_products, lagged_squares = (
        np.zeros_like(theta) for _ in range(4)
    )
    for step_deviations in deviations.T:
        previous = current
        current = step_deviations[:, None] - theta * current
        cross_products += current * previous
        lagged_squares += previous * previous
    phi = np.divide(
        cross_products,
        lagged_squares,
        out=np.zeros_like(theta),
        where=lagged_squares > 0,
    )
    phi = phi.clip(-MAX_PHI, MAX_PHI)
    rss = (
        (1 + phi * phi) * lagged_squares + current * current - 2 * phi * cross_products
    )
    return phi, rss, current - phi * previous


def _fit(deviations: np.ndarray) -> np.ndarray:
    """Fit series that are left-padded with zeros, returning phi, theta and the next deviation as three rows."""
    series_idx = np.arange(len(deviations))
    theta = np.zeros(len(deviations))
    for step_size in _STEP_SIZES:
        candidates = (theta[:, None] + step_size * _STEPS).clip(-1, 1)
        phi, rss, residual = _fit_phi(deviations, candidates)
        best_idx = (series_idx, rss.argmin(axis=1))
        theta = candidates[best_idx]
    return np.stack(
        [
            phi[best_idx],
            theta,
            phi[best_idx] * deviations[:, -1] + theta * residual[best_idx],
        ]
    )


def _padded_deviations(series: pa.RecordBatch) -> np.ndarray:
    lengths = series["length"].to_numpy()
    means = series["mu"].to_numpy()
    ages = np.arange(lengths.max())
    deviations_by_age = np.where(ages < lengths[:, None], -means[:, None], 0.0)
    points = series["points"].flatten()
    series_idx = np.repeat(
        np.arange(len(series)), pc.list_value_length(series["points"]).to_numpy()
    )
    deviations_by_age[series_idx, points.field("age").to_numpy()] += points.field(
        "value"
    ).to_numpy()
    return deviations_by_age[:, ::-1]


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fitted = np.zeros((3, len(batch)))
        non_null_idx = np.flatnonzero(
            batch["points"].is_valid().to_numpy(zero_copy_only=False)
        )
        for start in range(0, len(non_null_idx), _SERIES_BATCH_SIZE):
            chunk_idx = non_null_idx[start : start + _SERIES_BATCH_SIZE]
            fitted[:, chunk_idx] = _fit(_padded_deviations(batch.take(chunk_idx)))
        result = batch.drop_columns("points")
        for name, values in zip(
            ("phi", "theta", "next_deviation"), fitted, strict=True
        ):
            result = result.append_column(name, pa.array(values))
        yield result


def log_likelihood_gradients(
    deviations: np.ndarray, phi: float, theta: float
) -> tuple[float, np.ndarray]:
    """Return the variance (mean squared residual) and the per-step gradients of the Gaussian log-likelihood.

    Gradients are with respect to mu, phi, theta and the variance. The series is initialised at its mean, so the
    presample deviation is 0 regardless of mu.
    """
    residual = 0.0
    residual_gradient = np.zeros(3)
    prev_deviation = 0.0
    residuals = []
    gradients = []
    for step, deviation in enumerate(deviations):
        residual_gradient = (
            np.array([phi * (step > 0) - 1, -prev_deviation, -residual])
            - theta * residual_gradient
        )
        residual = deviation - phi * prev_deviation - theta * residual
        prev_deviation = deviation
        residuals.append(residual)
        gradients.append(-residual * residual_gradient)
    squared_residuals = np.square(residuals)
    variance = float(squared_residuals.mean())
    if not variance:
        return variance, np.zeros((len(deviations), 4))
    return (
        variance,
        np.column_stack([gradients, (squared_residuals / variance - 1) / 2]) / variance,
    )


def fit_arma(series: DataFrame) -> DataFrame:
    """Fit an ARMA(1,1) model per row, replacing ``points`` with ``phi``, ``theta`` and ``next_deviation``.

    Each row is one series of ``length`` steps with mean ``mu``. Its ``points`` are structs of ``age``
    (0 for the latest step) and ``value``; missing steps are treated as 0. Rows with null ``points`` get a
    constant model. The forecast ``s`` steps ahead is ``mu + next_deviation * phi ** (s - 1)``.
    """
    schema = extend_schema(
        series.drop("points").schema, phi=DOUBLE, theta=DOUBLE, next_deviation=DOUBLE
    )
    return series.mapInArrow(_fit_batches, schema)
