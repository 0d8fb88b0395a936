"""Forecast laws: grids agree with points, envelopes keep order, matrices match cells."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from gridcast.operators import forecast as fc
from gridcast.plans import forecasts
from gridcast.sources.registry import ScoringModel

# The fixed coefficients below are made up for the test.
MODEL = ScoringModel("test", "test_v1", -1.0, (0.15, 0.1, 0.03, 0.02, 0.01))


def test_known_points(spark):
    rows = [(1, 41.88, -87.63, dt.date(2024, 12, 15), 7), (2, 41.79, -87.68, dt.date(2024, 12, 15), 7),
            (3, 41.64, -87.94, dt.date(2024, 12, 15), 1), (4, 42.02, -87.52, dt.date(2024, 12, 15), 30),
            (5, 41.83, -87.73, dt.date(2024, 12, 16), 7)]
    df = spark.createDataFrame(rows, "request_id long, latitude double, longitude double, "
                                     "prediction_date date, horizon_days int")
    got = {r.request_id: (r.cell_id, r.predicted_count, r.confidence_lower, r.confidence_upper, r.risk_level)
           for r in fc.score_points(df, MODEL).collect()}
    assert got == {1: (67, 21.89, 12.72, 31.06, "high"), 2: (36, 12.63, 5.66, 19.59, "medium"),
                   3: (0, 0.63, 0.0, 2.19, "low"), 4: (99, 179.68, 153.41, 205.96, "critical"),
                   5: (44, 10.03, 3.82, 16.24, "medium")}


def test_grid_at_default_resolution_equals_rescaled_grid(spark):
    grids = spark.createDataFrame([(1, dt.date(2024, 12, 15), 7, 10)],
                                  "request_id long, prediction_date date, horizon_days int, grid_resolution int")
    a = {(r.lat_bin, r.lon_bin): (r.predicted_count, r.risk_level) for r in fc.score_grid(grids, MODEL).collect()}
    b = {(r.lat_bin, r.lon_bin): (r.predicted_count, r.risk_level)
         for r in fc.score_grid_rescaled(grids, MODEL).collect()}
    assert a == b and len(a) == 100
    assert a[(0, 0)][0] == 4.42 and a[(9, 9)][0] == 41.93


def test_grid_matrix_matches_cells(spark):
    d = data_dir("odd")
    cells = {(r.request_id, r.lat_bin, r.lon_bin): (r.predicted_count, r.risk_level)
             for r in forecasts.grid_forecast_job(spark, d).collect()}
    mats = forecasts.grid_matrix(spark, d).collect()
    assert len(mats) == len({k[0] for k in cells})
    for m in mats:
        n = m.grid_resolution
        assert len(m.grid) == n and all(len(row) == n for row in m.grid)
        for a in range(n):
            for b in range(n):
                assert (m.grid[a][b], m.risk_grid[a][b]) == cells[(m.request_id, a, b)]
        assert tuple(m.bounds) == (41.64, 42.02, -87.94, -87.52)


def test_export_envelopes_keep_submitted_order(spark):
    d = data_dir("odd")
    rows = forecasts.batch_forecast_job(spark, d).collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r.batch_id, []).append(r)
    env = forecasts.prediction_export(spark, d).collect()
    assert {e.batch_id for e in env} == set(by_batch)
    for e in env:
        members = sorted(by_batch[e.batch_id], key=lambda r: (r.pos is not None, r.pos or 0, r.request_id))
        assert e.n_predictions == len(members) == len(e.predictions)
        assert 1 <= e.n_predictions <= 100
        assert [p.cell_id for p in e.predictions] == [m.cell_id for m in members]
        assert [p.predicted_count for p in e.predictions] == [m.predicted_count for m in members]


def test_forecast_invariants(spark):
    d = data_dir("odd")
    rows = forecasts.point_forecast_job(spark, d).collect()
    assert rows
    for r in rows:
        assert r.confidence_lower <= r.predicted_count <= r.confidence_upper
        assert 0 <= r.cell_id <= 99


def test_catalog_versions(spark):
    d = data_dir("odd")
    cat = {r.model_id: r for r in forecasts.model_catalog(spark, d).collect()}
    reg = {r.model_id: r for r in spark.read.parquet(f"{d}/model_registry.parquet").collect()}
    for mid, r in cat.items():
        raw = reg[mid]
        if not raw.has_artifact:
            assert r.model_version == "baseline_v1" and r.model_type == "baseline"
        elif raw.metadata_json is None:
            assert r.model_version == "unknown" and r.model_name is None
    info = {r.model_id: r for r in forecasts.model_info(spark, d).collect()}
    assert all(list(r.grid_shape) == [10, 10] for r in info.values())
    assert all(r.metrics == {} for mid, r in info.items() if not reg[mid].has_artifact)


def test_scoring_plans_stay_in_the_jvm(spark):
    d = data_dir("odd")
    for q in (forecasts.point_forecast_job, forecasts.grid_forecast_job, forecasts.area_forecast_job,
              forecasts.score_stored_model):
        plan = q(spark, d)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_point_scoring_adds_no_shuffle(spark):
    df = spark.range(100).select(F.col("id").alias("request_id"), F.lit(41.9).alias("latitude"),
                                 F.lit(-87.6).alias("longitude"), F.lit(dt.date(2024, 1, 1)).alias("prediction_date"),
                                 F.lit(7).alias("horizon_days"))
    plan = fc.score_points(df, MODEL)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_grids_and_lattices_are_generated_by_several_tasks(spark):
    for query in (forecasts.grid_forecast_job, forecasts.grid_rescaled, forecasts.area_forecast_job):
        tasks = query(spark, data_dir("sf0.001")).select(F.spark_partition_id().alias("p")).distinct().count()
        assert tasks > 1
