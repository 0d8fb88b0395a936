"""Poisson fit: agrees with a direct NumPy Newton solve and has zero gradient at the solution."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from gridcast.operators.fit import AllZeroTarget, fit_poisson
from gridcast.plans import history, models


def _numpy_fit(X, y, alpha, penalise):
    beta = np.zeros(X.shape[1])
    beta[0] = math.log(y.mean())
    for _ in range(100):
        mu = np.exp(X @ beta)
        g = X.T @ (mu - y) / len(y) + alpha * penalise * beta
        h = (X * mu[:, None]).T @ X / len(y) + np.diag(alpha * penalise)
        step = np.linalg.solve(h, g)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_fit_matches_numpy_on_built_rows(spark):
    rng = np.random.default_rng(7)
    n = 3000
    x1 = rng.integers(0, 10, n)
    x2 = rng.integers(0, 7, n)
    y = rng.poisson(np.exp(-1.0 + 0.1 * x1 - 0.05 * x2))
    rows = [(int(a), int(b), 12, int(c)) for a, b, c in zip(x1, x2, y)]
    df = spark.createDataFrame(rows, "a int, b int, hour int, y long")
    for alpha in (0.0, 0.5):
        fit = fit_poisson(df, alpha=alpha, features=("a", "b", "hour"), target="y")
        if alpha > 0:
            X = np.column_stack([np.ones(n), x1, x2, np.full(n, 12)])
            ref = _numpy_fit(X, y.astype(float), alpha, np.array([0, 1, 1, 1.0]))
            got = [fit.intercept, fit.weights["a"], fit.weights["b"], fit.weights["hour"]]
        else:
            X = np.column_stack([np.ones(n), x1, x2])
            ref = _numpy_fit(X, y.astype(float), 0.0, np.array([0, 1, 1.0]))
            got = [fit.intercept, fit.weights["a"], fit.weights["b"]]
            assert fit.weights["hour"] == 0.0
        assert np.allclose(got, ref, atol=1e-8)


def test_all_zero_target_is_refused(spark):
    df = spark.createDataFrame([(1, 12, 0), (2, 12, 0)], "a int, hour int, y long")
    with pytest.raises(AllZeroTarget):
        fit_poisson(df, features=("a", "hour"), target="y")


def test_training_job_solves_its_objective(spark, sf001):
    coef = models.model_training_job(spark, sf001).first()
    tc = models.training_table(spark, sf001)
    eta = (F.lit(coef.intercept) + F.lit(coef.w_lat_bin) * F.col("lat_bin") + F.lit(coef.w_lon_bin) * F.col("lon_bin")
           + F.lit(coef.w_day_of_week) * F.col("day_of_week") + F.lit(coef.w_month) * F.col("month")
           + F.lit(coef.w_hour) * F.col("hour"))
    r = F.exp(eta) - F.col("crime_count")
    g = tc.agg(F.avg(r).alias("g0"), *[F.avg(r * F.col(c)).alias(c) for c in
                                       ("lat_bin", "lon_bin", "day_of_week", "month")]).first()
    assert abs(g.g0) < 1e-9
    for c, w in (("lat_bin", coef.w_lat_bin), ("lon_bin", coef.w_lon_bin),
                 ("day_of_week", coef.w_day_of_week), ("month", coef.w_month)):
        assert abs(g[c] + 1.0 * w) < 1e-8
    assert abs(coef.w_hour) < 1e-9
    assert coef.n_rows == tc.count()


def test_unpenalized_fit_balances_mean(spark, sf001):
    c = models.poisson_fit_unpenalized(spark, sf001).first()
    tc = models.training_table(spark, sf001)
    eta = (F.lit(c.intercept) + F.lit(c.w_lat_bin) * F.col("lat_bin") + F.lit(c.w_lon_bin) * F.col("lon_bin")
           + F.lit(c.w_day_of_week) * F.col("day_of_week") + F.lit(c.w_month) * F.col("month"))
    assert abs(tc.agg(F.avg(F.exp(eta) - F.col("crime_count"))).first()[0]) < 1e-9
    assert c.w_hour == 0.0


def test_alpha_selection_picks_least_deviance(spark, sf001):
    rows = models.alpha_selection(spark, sf001).collect()
    assert [r.alpha for r in rows] == [0.01, 0.1, 1.0, 10.0, 100.0]
    best = min(rows, key=lambda r: (r.deviance, r.alpha))
    assert [r.chosen for r in rows] == [r is best for r in rows]


def test_saved_tree_predicts_better_than_the_poisson_model(spark, sf001):
    rows = models.saved_model_forecast_job(spark, sf001).toPandas()
    assert (rows.rate > 0).all()
    y, mu = rows.crime_count.to_numpy(float), rows.rate.to_numpy()
    deviance = np.mean(2 * (np.where(y > 0, y * np.log(np.where(y > 0, y, 1) / mu), 0) - (y - mu)))
    backtest = models.model_backtest_job(spark, sf001).first()
    assert backtest.n_test == len(rows)
    assert deviance < backtest.deviance


def test_backtest_metrics_equal_a_plain_calculation(spark):
    rng = np.random.default_rng(3)
    y, mu = rng.poisson(1.5, 200), rng.uniform(0.2, 3, 200)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, mu)], "crime_count long, mu double")
    got = models.backtest_metrics(df, F.col("mu")).first()
    expected = np.mean(2 * (np.where(y > 0, y * np.log(np.where(y > 0, y, 1) / mu), 0) - (y - mu)))
    assert got.deviance == pytest.approx(expected)
    assert got.mae == pytest.approx(np.abs(y - mu).mean())


def test_feature_fit_solves_its_objective(spark):
    """At the optimum the mean residual of each term, as a share of the mean rate, offsets its penalty."""
    d = data_dir("odd")
    terms = models.feature_table_fit(spark, d, reg_param=0.02).collect()
    rows = history.feature_table(spark, d).where("crime_count is not null").collect()
    X = np.array([[1, *r.crime_type_vec, *r.location_type_vec, *r.day_of_week_vec, r.latitude, r.longitude, r.hour, r.month]
                  for r in rows], dtype=float)
    y, beta = np.array([r.crime_count for r in rows], dtype=float), np.array([t.coefficient for t in terms])
    mu = np.exp(X @ beta)
    penalty = 0.02 * beta
    penalty[0] = 0
    assert np.allclose(X.T @ (mu - y) / mu.sum() + penalty, 0, atol=1e-5)
