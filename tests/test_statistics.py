"""Tests for quantiles, moments, associations, clustering and time-series models against brute-force references."""

import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import bag, collect_as_map, collect_as_dicts
from tests.shop import BEFORE, sale
from tillhouse.analytics.forecast import weekly_model_uncertainty
from tillhouse.analytics.regression import regression_coefficient_tests
from tillhouse.analytics.sales import weekly_sales
from tillhouse.operators import association
from tillhouse.operators.arma import fit_arma
from tillhouse.operators.association import cramers_v
from tillhouse.operators.frames import create_local_df
from tillhouse.operators.kmeans import kmeans
from tillhouse.operators.moments import (
    critical_t,
    exact_moments,
    t_test,
    two_sided_p_value,
)
from tillhouse.operators.quantiles import exact_quantiles, quantile_bin
from tillhouse.sources.inputs import read_mart

QUANTILE_PROBABILITIES = [
    Fraction(0),
    Fraction(1, 5),
    Fraction(1, 3),
    Fraction(1, 2),
    Fraction(99, 100),
    Fraction(1),
]


def compute_reference_quantiles(values: list[int]) -> list[Fraction]:
    ordered = sorted(values)
    positions = [
        probability * (len(ordered) - 1)
        for probability in QUANTILE_PROBABILITIES
        if ordered
    ]
    return [
        ordered[math.floor(pos)] * (1 - pos % 1) + ordered[math.ceil(pos)] * (pos % 1)
        for pos in positions
    ]


def test_quantiles_are_exact_for_any_distribution(spark):
    rng = random.Random(0)
    columns = {
        "any_long": [
            -(2**63),
            2**63 - 1,
            *(rng.randrange(-(2**63), 2**63) for _ in range(998)),
        ],
        "close_together": [
            2**60 + rng.randrange(2 ** rng.randrange(1, 50)) for _ in range(1000)
        ],
        "heavy_ties": [rng.choice((0, 0, 0, -1, 7)) for _ in range(1000)],
        "mostly_null": [5, 12] + [None] * 998,
        "single": [3] + [None] * 999,
        "absent": [None] * 1000,
    }
    df = create_local_df(
        spark,
        zip(*columns.values(), strict=True),
        ", ".join(f"{name} long" for name in columns),
    )
    actual = exact_quantiles(
        df, {name: col(name) for name in columns}, QUANTILE_PROBABILITIES
    )
    assert actual == {
        name: compute_reference_quantiles([v for v in column if v is not None])
        for name, column in columns.items()
    }


def test_quantile_weights_are_equivalent_to_repeated_rows(spark):
    counts = {100_001: 3, 100_002: 1, 100_050: 40, -4: 6}
    df = create_local_df(spark, counts.items(), "number long, copies long")
    actual = exact_quantiles(
        df, {"number": col("number")}, QUANTILE_PROBABILITIES, weight="copies"
    )
    assert actual["number"] == compute_reference_quantiles(
        list(Counter(counts).elements())
    )


def test_bins_are_right_closed_and_edges_are_deduplicated(spark):
    edges = [
        Fraction(1),
        Fraction(1),
        Fraction(1),
        Fraction(2),
        Fraction(7, 2),
        Fraction(5),
    ]
    binned_df = spark.range(1, 6).withColumn("bin", quantile_bin(col("id"), edges))
    assert collect_as_map(binned_df, "id", "bin") == {1: 0, 2: 0, 3: 1, 4: 2, 5: 2}


def test_moments_distinguish_perfect_from_near_perfect_fit(spark):
    x = col("id") + 10**12
    columns = {
        "x": x,
        "line": 3 * x - 1,
        "near": 3 * x + (col("id") == 5).cast("long"),
        "flat": lit(10**12),
    }
    moments = exact_moments(spark.range(10_000), columns)
    assert moments.mean("x") == 10**12 + Fraction(9999, 2)
    assert moments.r_squared("x", "line") == 1 > moments.r_squared("x", "near")
    assert moments.r_squared("x", "flat") is None


@pytest.mark.parametrize("degrees", [1, 2, 9, 200, 50_000, 999_999, 1_000_000, 10**8])
@pytest.mark.parametrize(
    "t", [Fraction(1, 100), Fraction(1), Fraction(3), Fraction(12)]
)
def test_p_values_match_integral_of_t_density(t, degrees):
    log_grid = np.linspace(0, 40, 2_000_001)
    x = float(t) * np.exp(log_grid)
    log_norm = (
        math.lgamma((degrees + 1) / 2)
        - math.lgamma(degrees / 2)
        - math.log(degrees * math.pi) / 2
    )
    tail_prob = np.trapezoid(
        x * np.exp(log_norm - (degrees + 1) / 2 * np.log1p(x * x / degrees)), log_grid
    )
    assert two_sided_p_value(t * t / (t * t + degrees), degrees) == pytest.approx(
        2 * tail_prob, rel=1e-5, abs=0
    )


def test_p_values_at_boundaries():
    assert two_sided_p_value(Fraction(0), 10) == 1
    assert two_sided_p_value(Fraction(1), 10) == 0


@pytest.mark.parametrize("degrees", [10**9, 10**12, 10**15])
@pytest.mark.parametrize(
    "t", [Fraction(1, 100), Fraction(17, 10), Fraction(18, 10), Fraction(12)]
)
def test_p_values_retain_precision_for_large_samples(t, degrees):
    correction_term = (
        math.exp(-t * t / 2) / math.sqrt(2 * math.pi) * (t**3 + t) / (2 * degrees)
    )
    assert t_test(t * t, degrees) == pytest.approx(
        math.erfc(t / math.sqrt(2)) + correction_term, rel=1e-10, abs=0
    )


@pytest.mark.parametrize(
    ("degrees", "t"), [(1, 12.706204736), (30, 2.042272456), (10**12, 1.959963985)]
)
def test_critical_values_match_t_table(degrees, t):
    assert critical_t(0.05, degrees) == pytest.approx(t, rel=1e-9)


def test_cramers_v_matches_contingency_table_reference(spark):
    rng = random.Random(1)
    rows = [
        (a, rng.choice((a // 2, a // 2, 0, None)), str(a % 150), 5)
        for a in rng.choices(range(400), k=3000)
    ]
    result_df = cramers_v(
        create_local_df(spark, rows, "a int, noisy int, derived string, constant int")
    )
    actual = collect_as_map(result_df.where("column_a = 'a'"), "column_b", "cramers_v")

    observed = pd.crosstab(
        *(np.array([str(row[i]) for row in rows]) for i in (0, 1))
    ).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(rows)
    reference_v = math.sqrt(
        ((observed - expected) ** 2 / expected).sum()
        / len(rows)
        / (min(observed.shape) - 1)
    )
    assert actual == {
        "noisy": pytest.approx(reference_v),
        "derived": pytest.approx(1),
        "constant": None,
    }
    assert result_df.count() == 6


@pytest.mark.parametrize("step", [1, -1])
def test_cramers_v_is_exact_for_skewed_values_across_many_buckets(
    spark, monkeypatch, settings, step
):
    monkeypatch.setattr(association, "BUCKET_VALUES", 6000)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    rng, n_rows = random.Random(2), 9000
    order_ids = rng.choices(range(-2000, 2000), k=n_rows)
    columns = {
        "item": list(range(n_rows)),
        "basket": order_ids,
        "buyer": [
            rng.choice((f"b{n // 2}", f"b{n // 2}", f"b{n % 1500}", "guest", None))
            for n in order_ids
        ],
        "product": [
            rng.choice((n % 1700, rng.randrange(3000), 0, None)) for n in order_ids
        ],
        "coupon": [None if n < 3 else rng.randrange(2500) for n in range(n_rows)],
        "weekday": [n % 7 for n in order_ids],
    }
    names = list(columns)[::step]
    schema = ", ".join(
        f"{name} {'string' if name == 'buyer' else 'int'}" for name in names
    )
    df = create_local_df(
        spark, zip(*map(columns.get, names), strict=True), schema
    ).repartition(3)

    def compute_reference_cramers_v(values_a: list, values_b: list) -> float:
        n_a = Counter(values_a)
        n_b = Counter(values_b)
        pair_counts = Counter(zip(values_a, values_b, strict=True))
        total = math.fsum(
            n * n / (n_a[a] * n_b[b]) for (a, b), n in pair_counts.items()
        )
        return math.sqrt((total - 1) / (min(len(n_a), len(n_b)) - 1))

    expected = {
        (a, b): compute_reference_cramers_v(columns[a], columns[b])
        for a, b in combinations(names, 2)
    }
    assert {(a, b): v for a, b, v in bag(cramers_v(df))} == pytest.approx(
        expected, rel=1e-9
    )


def test_regression_coefficient_statistics_for_three_points(spark, source):
    points = [
        sale(n, item_price=float(n), item_unit_total=total)
        for n, total in enumerate([0.0, 2.0, 1.0])
    ]
    slope_row = collect_as_dicts(
        regression_coefficient_tests(spark, source(sales_order_item_flat=points))
    )[1]
    std_error = math.sqrt(0.75)
    expected = [
        "item_price",
        0.5,
        std_error,
        1,
        2 / 3,
        0.5 - 12.7062047 * std_error,
        0.5 + 12.7062047 * std_error,
    ]
    assert list(slope_row.values()) == pytest.approx(expected)
    constant_dir = source(
        sales_order_item_flat=[point | {"item_unit_total": 3.0} for point in points]
    )
    assert set(
        bag(regression_coefficient_tests(spark, constant_dir), "p_value", "ci_low")
    ) == {(None, 3), (None, 0)}
    assert regression_coefficient_tests(
        spark, source(sales_order_item_flat=points[:2])
    ).isEmpty()


def test_weekly_model_standard_errors_match_finite_difference_estimates(
    spark, sample_dir
):
    sales = [
        row[1]
        for row in sorted(
            bag(weekly_sales(read_mart(spark, sample_dir)), "order_week", "total_sales")
        )
    ]
    actual = collect_as_dicts(weekly_model_uncertainty(spark, sample_dir))
    estimates = np.array([row["estimate"] for row in actual])

    def log_likelihoods(
        mu: float, phi: float, theta: float, sigma2: float
    ) -> np.ndarray:
        residuals = [0.0]
        for previous, current in zip([mu, *sales], sales, strict=False):
            residuals.append(
                current - mu - phi * (previous - mu) - theta * residuals[-1]
            )
        return -(np.log(2 * np.pi * sigma2) + np.square(residuals[1:]) / sigma2) / 2

    steps = np.diag(estimates * 1e-6)
    differences = np.array(
        [
            log_likelihoods(*estimates + step) - log_likelihoods(*estimates - step)
            for step in steps
        ]
    )
    gradients = differences / (2 * steps.diagonal()[:, None])
    std_errors = np.sqrt(np.linalg.inv(gradients @ gradients.T).diagonal())
    assert [row["std_error"] for row in actual] == pytest.approx(std_errors, rel=1e-4)
    assert [row["ci_high"] for row in actual] == pytest.approx(
        estimates + 1.959964 * std_errors, rel=1e-4
    )


@pytest.mark.parametrize("totals", [[], [1.0, 5.0, 2.0, 7.0], [3.0] * 9])
def test_short_or_constant_series_returns_estimates_without_standard_errors(
    spark, source, totals
):
    rows = [
        sale(n, order_created_at=BEFORE + timedelta(weeks=n), item_unit_total=t)
        for n, t in enumerate(totals)
    ]
    actual = collect_as_dicts(
        weekly_model_uncertainty(spark, source(sales_order_item_flat=rows))
    )
    assert [(row["estimate"] is None, row["std_error"]) for row in actual] == [
        (False, None)
    ] * (4 if totals else 0)


def test_kmeans_recovers_separated_clusters_from_poor_initialization(spark):
    rng = random.Random(2)
    rows = [
        (label, rng.gauss(2 * label - 2, 0.1), rng.gauss(label % 2, 0.1))
        for label in [0, 1, 1, 2] * 100
    ]
    points_df = create_local_df(spark, rows, "cloud int, x double, y double")
    initial_cluster = (col("x") > -0.1).cast("int") + (col("x") > 0.1).cast("int")
    clustered_df = points_df.withColumn(
        "cluster", kmeans(points_df, ["x", "y"], initial_cluster, 3)
    )
    assert bag(clustered_df, "cloud", "cluster") == {
        (0, 0): 100,
        (1, 1): 200,
        (2, 2): 100,
    }


@pytest.mark.parametrize(
    ("distinct_points", "clusters"), [(1, 1), (3, 3), (5, 5), (6, 5)]
)
def test_kmeans_avoids_empty_clusters_and_groups_identical_points(
    spark, distinct_points, clusters
):
    positions = [0.0] * 95 + [n / 1000 for n in range(distinct_points)]
    points_df = create_local_df(spark, enumerate(positions), "rank int, x double")
    initial_cluster = (col("rank") * 5 / len(positions)).cast("int")
    clustered_df = points_df.select(
        "x", kmeans(points_df, ["x"], initial_cluster, 5).alias("cluster")
    ).distinct()
    assert set(collect_as_map(clustered_df, "x", "cluster").values()) == set(
        range(clusters)
    )


def test_arma_fit_is_independent_of_other_series_in_batch(spark):
    def build_row(name: str, weekly_values: list[float]) -> tuple:
        points = [
            {"age": age, "value": value}
            for age, value in enumerate(weekly_values)
            if value
        ]
        return name, len(weekly_values), sum(weekly_values) / len(weekly_values), points

    short = build_row("short", [5.0, 0, 4, 3, 0, 1])
    long = build_row("long", [float(week % 7) for week in range(90)])
    schema = "name string, length int, mu double, points array<struct<age: int, value: double>>"
    isolated = bag(fit_arma(create_local_df(spark, [short], schema)))
    batched = bag(
        fit_arma(
            create_local_df(
                spark, [short, long, ("none", 3, 1.0, None)] * 700, schema
            ).coalesce(1)
        )
    )
    assert list(batched.values()) == [700] * 3
    assert {*isolated, ("none", 3, 1.0, 0, 0, 0)} < set(batched)
