"""Column expressions that turn features into rates, counts, intervals and risk levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.settings import FEATURES, RISK_THRESHOLDS, RISK_TOP, Z_95


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def linear_predictor(intercept: Column | float, weights: Sequence[Column | float],
                     features: Sequence[Column | str]) -> Column:
    """intercept + w1*x1 + ... + w5*x5, summed left to right in doubles."""
    def lit(v):
        return v if isinstance(v, Column) else F.lit(float(v))
    eta = lit(intercept)
    for w, x in zip(weights, features):
        eta = eta + lit(w) * _col(x).cast("double")
    return eta


def poisson_rate(intercept: Column | float, weights: Sequence[Column | float],
                 features: Sequence[Column | str] = FEATURES) -> Column:
    """Daily rate exp(intercept + w . x) of a Poisson regression."""
    return F.exp(linear_predictor(intercept, weights, features))


def round_count(x: Column | str) -> Column:
    """Round to 2 decimals, to the nearest of the double's exact value, ties to even.

    This is how a Python float rounds; ``format_number`` rounds the exact binary value
    half-even, whereas ``round`` and ``bround`` round the shortest decimal text.
    """
    x = _col(x)
    return F.regexp_replace(F.format_number(x, 2), ",", "").try_cast("double")


def round_interval(x: Column | str) -> Column:
    """Round an interval end as a NumPy float does: rint(x * 100) / 100."""
    return F.rint(_col(x) * F.lit(100.0)) / F.lit(100.0)


def interval_lower(m: Column | str, z: float = Z_95) -> Column:
    """Lower end of the normal interval m - z sqrt(m), never below 0."""
    m = _col(m)
    return F.greatest(F.lit(0.0), m - F.lit(z) * F.sqrt(m))


def interval_upper(m: Column | str, z: float = Z_95) -> Column:
    m = _col(m)
    return m + F.lit(z) * F.sqrt(m)


def risk_level(m: Column | str, thresholds=RISK_THRESHOLDS, top: str = RISK_TOP) -> Column:
    """Risk level of an unrounded expected count."""
    m = _col(m)
    expr = None
    for limit, name in thresholds:
        expr = F.when(m < F.lit(limit), F.lit(name)) if expr is None else expr.when(m < F.lit(limit), F.lit(name))
    return expr.otherwise(F.lit(top))


def poisson_deviance_term(y: Column | str, mu: Column | str) -> Column:
    """2 (y ln(y/mu) - (y - mu)), with y ln(y/mu) taken as 0 when y is 0."""
    y, mu = _col(y).cast("double"), _col(mu)
    first = F.when(y > 0, y * F.log(y / mu)).otherwise(F.lit(0.0))
    return F.lit(2.0) * (first - (y - mu))
