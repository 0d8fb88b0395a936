"""Fits, segmentations and saved models against plain calculations."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from gridcast.operators.changes import segments
from gridcast.operators.fit import AllZeroTarget, fit_poisson
from gridcast.operators.history import current_history, located
from gridcast.operators.sparse import fit_sparse
from gridcast.operators.uncertainty import bootstrap_fits, rate_deviation
from gridcast.plans import forecasts, history, models, training
from gridcast.plans.models import training_table
from gridcast.settings import FEATURES
from gridcast.sources.tables import read_table


def cheapest(counts, penalty):
    """The best of all segmentations: least cost, fewest runs, earliest differing change."""
    def cost(a, b):
        s = sum(counts[a:b])
        return -2 * s * math.log(s / (b - a)) if s else 0.0
    days, found = len(counts), []
    for k in range(days):
        for cuts in itertools.combinations(range(1, days), k):
            edges = [0, *cuts, days]
            found.append((round(sum(map(cost, edges, edges[1:])) + penalty * k, 8), k, [0, *cuts]))
    return min(found)[2]


def test_segments_equal_exhaustive_search():
    draw = np.random.default_rng(1)
    series = [draw.poisson(draw.choice([0.2, 1, 6], 9), 9) for _ in range(40)]
    # Symmetric series have several cheapest segmentations.
    series += [np.array(s) for s in ([0, 5, 0, 5, 0], [3, 0, 3], [0] * 6, [7], [1, 1, 9, 9, 1, 1], [0, 9, 0, 0, 9, 0])]
    for counts in series:
        for penalty in (0.5, 3.0, 8.0):
            assert segments(counts, penalty) == cheapest(counts.tolist(), penalty), (counts, penalty)


def test_sparse_fit_meets_its_optimality_conditions(spark):
    draw = np.random.default_rng(2)
    rows = [(str(draw.choice(["a", "b", "c"])), float(x), int(draw.poisson(np.exp(0.2 + 0.3 * x)))) for x in draw.normal(40, 1, 400) - 40]
    rows += [("only without target", 0.1, None), (None, 5.0, 2)]
    labels = {"kind": ["a", "b", "c", "only without target"]}
    df = spark.createDataFrame([(k, x + 40, y) for k, x, y in rows], "kind string, x double, y long")
    alpha = 0.02
    found = dict(fit_sparse(df, labels, ["x"], "y", alpha))
    kept = [(k, x + 40, y) for k, x, y in rows if y is not None]
    columns = {"intercept": [1.0] * len(kept), **{f"kind={v}": [float(k == v) for k, _, _ in kept] for v in labels["kind"]}, "x": [x for _, x, _ in kept]}
    assert list(found) == list(columns)
    x, y, w = np.array(list(columns.values())).T, np.array([y for *_, y in kept], float), np.array(list(found.values()))
    g = x.T @ (np.exp(x @ w) - y) / len(y)
    assert abs(g[0]) <= 1e-6
    for slope, weight in zip(g[1:], w[1:]):
        assert abs(slope + alpha * np.sign(weight)) <= 1e-6 if weight else abs(slope) <= alpha + 1e-6
    assert found["kind=only without target"] == 0.0 and 0.0 in w[1:4] and found["x"] > 0
    with pytest.raises(AllZeroTarget):
        fit_sparse(df.withColumn("y", F.lit(0)), labels, ["x"], "y", alpha)


def test_bootstrap_deviation_is_near_the_analytic_one(spark):
    train = training_table(spark, data_dir("sf0.01")).where("incident_date < '2025-01-01'")
    fits = bootstrap_fits(train)
    assert fits == bootstrap_fits(train.repartition(5)) and len(fits) == 200
    f = fit_poisson(train)
    free = [c for c in FEATURES if c != "hour"]
    rows = train.groupBy(*FEATURES).agg(F.count("*").alias("n"), F.sum("crime_count").alias("s"), F.sum(F.col("crime_count") ** 2).alias("q")) \
        .withColumn("sd", rate_deviation(fits)).toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[free]]).astype(float)
    mu, n = np.exp(x @ np.array([f.intercept, *(f.weights[c] for c in free)])), rows["n"].to_numpy()
    hessian = np.linalg.inv((x.T * mu * n) @ x + n.sum() * np.diag([0, 1, 1, 1, 1]))
    noise = rows["q"] - 2 * mu * rows["s"] + n * mu ** 2
    expected = mu * np.sqrt(np.einsum("ij,jk,ik->i", x, hessian @ ((x.T * noise.to_numpy()) @ x) @ hessian, x))
    assert (abs(rows["sd"] / expected - 1) < 0.25).all()


def test_interval_backtest_laws(spark):
    rows = training.interval_backtest_job(spark, data_dir("odd"))
    assert rows.where("full_lower > lower or full_upper < upper or rate_sd <= 0").isEmpty()
    assert rows.count() == training_table(spark, data_dir("odd")).where("incident_date >= '2025-01-01'").count()
    shares = training.interval_shares(rows).first()
    assert 0.9 < shares.coverage <= shares.full_coverage <= 1


def test_hourly_fit_equals_a_fit_on_all_hours(spark):
    d = data_dir("odd")
    incidents = current_history(read_table(spark, d, "incidents"), columns=["occurred_at", "latitude", "longitude", "crime_count"])
    counts = training_table(spark, d)
    hours = located(incidents).groupBy("cell_id", "incident_date", F.hour("occurred_at").alias("hour")).agg(F.sum("crime_count").alias("n"))
    dense = (counts.drop("hour", "crime_count").withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
             .join(hours, ["cell_id", "incident_date", "hour"], "left").withColumn("crime_count", F.coalesce("n", F.lit(0)) * 24))
    expected = fit_poisson(dense)
    got = training.hourly_area_forecast_job(spark, d).toPandas()
    assert len(got) == forecasts.area_forecast_job(spark, d).count()
    asked = {r.request_id: r for r in read_table(spark, d, "area_requests").collect()}
    for r in got.head(300).itertuples():
        a = asked[r.request_id]
        x = dict(zip(FEATURES, (r.cell_id // 10, r.cell_id % 10, a.day_of_week, a.month, a.hour)))
        assert r.rate == pytest.approx(math.exp(expected.intercept + sum(expected.weights[c] * v for c, v in x.items())), rel=1e-6)


def test_change_points_cover_every_day(spark):
    from gridcast.plans import patterns
    d = data_dir("odd")
    runs = patterns.cell_change_points(spark, d).toPandas().sort_values(["cell_id", "start_date"])
    total, days = training_table(spark, d).agg(F.sum("crime_count"), F.countDistinct("incident_date")).first()
    length = (runs["end_date"] - runs["start_date"]).map(lambda gap: gap.days + 1)
    assert runs["n_offences"].sum() == total and (length.groupby(runs["cell_id"]).sum() == days).all() and runs["cell_id"].nunique() == 100
