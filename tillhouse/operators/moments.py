"""Exact means, variances and covariances of integer columns, and related statistical tests."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import combinations_with_replacement, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, kurtosis, try_multiply

# For large degrees of freedom, the continued fraction loses about log10(dof) digits to cancellation.
_DECIMAL_PRECISION = 60
_GAMMA_SHIFT = 32


@dataclass(frozen=True)
class Moments:
    """Exact sums over ``n`` rows, which distinguish a constant column or perfect fit from an approximate one."""

    n: int
    lowest: Mapping[str, int]
    highest: Mapping[str, int]
    sums: Mapping[str, int]
    product_sums: Mapping[frozenset[str], int]

    def mean(self, name: str) -> Fraction:
        """Return the mean of a column. Requires at least one row."""
        return Fraction(self.sums[name], self.n)

    def scatter(self, x: str, y: str) -> Fraction:
        """Return the sum of the products of two columns' deviations from their means."""
        if not self.n:
            return Fraction(0)
        return self.product_sums[frozenset((x, y))] - self.mean(x) * self.sums[y]

    def r_squared(self, x: str, y: str) -> Fraction | None:
        """Return the squared Pearson correlation, or ``None`` if either column is constant."""
        denominator = self.scatter(x, x) * self.scatter(y, y)
        return self.scatter(x, y) ** 2 / denominator if denominator else None


def _exact_product(x: Column, y: Column) -> Column:
    # Decimal multiplication is slow, so use it only when the product overflows a long.
    decimal_product = x.cast("decimal(19,0)") * y.cast("decimal(19,0)")
    return coalesce(try_multiply(x, y).cast("decimal(38,0)"), decimal_product)


def exact_moments(df: DataFrame, columns: Mapping[str, Column]) -> Moments:
    """Compute the moments of non-null integer expressions in one scan that returns a single row."""
    integers_df = df.select(
        *[column.cast("long").alias(name) for name, column in columns.items()]
    )
    pairs = list(combinations_with_replacement(columns, 2))
    n, min_values, max_values, sums, product_sums = integers_df.agg(
        F.count("*"),
        array(*map(F.min, columns)),
        array(*map(F.max, columns)),
        array(*map(F.sum, columns)),
        array(*[F.sum(_exact_product(col(x), col(y))) for x, y in pairs]),
    ).first()
    if not n:
        return Moments(0, {}, {}, {}, {})
    stats_by_column = (
        dict(zip(columns, values, strict=True))
        for values in (min_values, max_values, sums)
    )
    return Moments(
        n,
        *stats_by_column,
        dict(zip(map(frozenset, pairs), map(int, product_sums), strict=True)),
    )


def normality_stats(value: Column) -> dict[str, Column]:
    """Return aggregates for the Jarque-Bera normality test. A normal distribution has skewness 0 and kurtosis 3."""
    skewness = F.skewness(value)
    excess_kurtosis = kurtosis(value)
    jarque_bera = F.count(value) * (
        skewness * skewness / 6 + excess_kurtosis * excess_kurtosis / 24
    )
    return {
        "skewness": skewness,
        "kurtosis": excess_kurtosis + 3,
        "jarque_bera": jarque_bera,
        "jarque_bera_p_value": exp(-jarque_bera / 2),
    }


def _log_beta_with_half(a: float) -> float:
    """Compute ``log B(a, 1/2)``.

    Subtracting two log-gammas loses precision for large ``a``, so this uses Stirling's series for their difference.
    The gamma recurrence first shifts ``a`` into the range where that series is accurate.
    """
    z = a + _GAMMA_SHIFT
    log_ratio = (
        math.log(z) / 2
        - 1 / (8 * z)
        + 1 / (192 * z**3)
        - 1 / (640 * z**5)
        + 17 / (14336 * z**7)
    )
    return (
        math.log(math.pi) / 2
        - log_ratio
        + sum(math.log1p(0.5 / (a + step)) for step in range(_GAMMA_SHIFT))
    )


def _incomplete_beta(
    a: Decimal, b: Decimal, x: Decimal, one_minus_x: Decimal, log_beta: Decimal
) -> Decimal:
    """Evaluate the regularised incomplete beta function at ``x`` using its continued fraction."""
    if x * (b + 1) > one_minus_x * (a + 1):
        return 1 - _incomplete_beta(b, a, one_minus_x, x, log_beta)
    if x == 0:
        return x
    numerator = Decimal(1)
    denominator = Decimal(0)
    fraction = Decimal(1)
    for step in count(1):
        m = step // 2
        factor = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = factor * x / ((a + step - 1) * (a + step))
        numerator = 1 + term / numerator
        denominator = 1 / (1 + term * denominator)
        fraction *= numerator * denominator
        if step % 2 and abs(numerator * denominator - 1) < Decimal("1e-18"):
            return (a * x.ln() + b * one_minus_x.ln() - log_beta).exp() / (a * fraction)


def two_sided_p_value(r_squared: Fraction, dof: int) -> float:
    """Return the two-sided p-value of a correlation, using Student's t at any sample size."""
    with localcontext(prec=_DECIMAL_PRECISION):
        unexplained, explained = (
            Decimal(ratio.numerator) / ratio.denominator
            for ratio in (1 - r_squared, r_squared)
        )
        log_beta = Decimal(_log_beta_with_half(dof / 2))
        return float(
            _incomplete_beta(
                Decimal(dof) / 2, Decimal("0.5"), unexplained, explained, log_beta
            )
        )


def t_test(t_squared: Fraction, dof: int) -> float:
    """Return the two-sided tail probability of Student's t with ``dof`` degrees of freedom."""
    return two_sided_p_value(t_squared / (t_squared + dof), dof)


def critical_t(p_value: float, dof: int) -> float:
    """Find the critical t value for a two-sided ``p_value`` by bisection."""
    low, high = 0.0, 1 / p_value
    while (middle := (low + high) / 2) not in (low, high):
        low, high = (
            (middle, high)
            if t_test(Fraction(middle) ** 2, dof) > p_value
            else (low, middle)
        )
    return middle
