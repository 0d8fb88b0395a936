"""Production jobs: incremental history load, idempotent reruns, model registration."""

import os

import pyarrow.compute as pc
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir
from gridcast.plans import forecasts, jobs
from gridcast.plans import history as hq
from gridcast.sources.registry import load_model
from gridcast.sources.tables import read_path
from sql_check import compare


def _split_by_month(src, out_dir, months_first):
    t = pq.read_table(src)
    months = sorted(set(t.column("source_month").to_pylist()))
    first, second = os.path.join(out_dir, "a"), os.path.join(out_dir, "b")
    os.makedirs(first)
    os.makedirs(second)
    cut = pa.array(months[:months_first])
    pq.write_table(t.filter(pc.is_in(t.column("source_month"), value_set=cut)), os.path.join(first, "part.parquet"))
    pq.write_table(t.filter(pc.invert(pc.is_in(t.column("source_month"), value_set=cut))),
                   os.path.join(second, "part.parquet"))
    return first, second


def _read(spark, path):
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


def _partition_files(path):
    out = {}
    for d in sorted(os.listdir(path)):
        if d.startswith("occurrence_month="):
            full = os.path.join(path, d)
            out[d] = sorted((f, os.path.getmtime(os.path.join(full, f))) for f in os.listdir(full))
    return out


def test_history_load_is_incremental_and_idempotent(spark, tmp_path):
    d = data_dir("odd")
    first, second = _split_by_month(f"{d}/incidents.parquet", str(tmp_path), 40)
    hist_path, quar = str(tmp_path / "history"), str(tmp_path / "quarantine")
    jobs.incident_history_run(spark, first, hist_path, quar)
    before = _partition_files(hist_path)
    jobs.incident_history_run(spark, second, hist_path, quar)
    after = _partition_files(hist_path)
    table = _read(spark, hist_path).drop("occurrence_month")
    assert compare(table, hq.INCIDENT_HISTORY_SQL, d) == []
    # Months that no second-half incident touches keep their files as they were.
    t2 = spark.read.parquet(second)
    touched = {r[0] for r in hq.incident_history_load(spark, d).join(t2.select("incident_id").distinct(), "incident_id")
               .select(F.date_format("occurred_at", "yyyy-MM")).distinct().collect()}
    untouched = [p for p in before if p.split("=")[1] not in touched]
    assert untouched and all(before[p] == after[p] for p in untouched)
    jobs.incident_history_run(spark, second, hist_path, quar)
    assert compare(_read(spark, hist_path).drop("occurrence_month"), hq.INCIDENT_HISTORY_SQL, d) == []
    q = _read(spark, quar)
    assert q.count() == _read(spark, hist_path).where(~F.col("location_ok")).count()


def test_point_job_writes_forecasts_and_rejects(spark, tmp_path):
    d = data_dir("odd")
    out, rej = str(tmp_path / "out"), str(tmp_path / "rej")
    args = ("mdl-1007", "2025-07-01 00:00:00", f"{d}/forecast_requests.parquet", f"{d}/model_registry.parquet", out, rej)
    jobs.point_forecast_run(spark, *args)
    first = sorted(_read(spark, out).collect())
    assert compare(_read(spark, out), forecasts.POINT_FORECAST_SQL, d) == []
    jobs.point_forecast_run(spark, *args)
    assert sorted(_read(spark, out).collect()) == first
    assert spark.read.parquet(rej).where("size(reasons) = 0").count() == 0


def test_batch_and_grid_jobs(spark, tmp_path):
    d = data_dir("odd")
    jobs.batch_forecast_run(spark, "mdl-1007", "2025-07-01 00:00:00", f"{d}/forecast_requests.parquet",
                            f"{d}/model_registry.parquet", str(tmp_path / "env"), str(tmp_path / "brej"))
    env = spark.read.json(str(tmp_path / "env"))
    assert env.count() == forecasts.prediction_export(spark, d).count()
    assert spark.read.parquet(str(tmp_path / "brej")).where("size(reasons) = 0").count() == 0
    jobs.grid_forecast_run(spark, "mdl-1007", f"{d}/grid_requests.parquet", f"{d}/model_registry.parquet",
                           str(tmp_path / "cells"), str(tmp_path / "mats"), str(tmp_path / "grej"))
    assert spark.read.parquet(str(tmp_path / "mats")).count() == forecasts.grid_matrix(spark, d).count()


def test_training_registers_a_usable_model(spark, tmp_path):
    d = data_dir("odd")
    hist_path = str(tmp_path / "history")
    jobs.incident_history_run(spark, f"{d}/incidents.parquet", hist_path, str(tmp_path / "q"))
    registry = str(tmp_path / "registry")
    out = jobs.training_run(spark, hist_path, registry, "mdl-new", "9.0.0")
    model = load_model(read_path(spark, registry, "model_registry"), "mdl-new")
    assert model.model_version == "9.0.0"
    assert abs(model.intercept - out["intercept"]) < 1e-12
    jobs.backtest_run(spark, hist_path, str(tmp_path / "bt"), "9.0.0")
    assert spark.read.parquet(str(tmp_path / "bt")).first().model_version == "9.0.0"
    jobs.feature_table_run(spark, hist_path, str(tmp_path / "ft"), str(tmp_path / "vocab"))
    vocab = jobs.load_vocabularies(spark, str(tmp_path / "vocab"))
    assert vocab.values["day_of_week"] == list(range(7))
    jobs.raster_run(spark, hist_path, str(tmp_path / "raster"))
    assert spark.read.parquet(str(tmp_path / "raster")).count() == 2500


def test_exported_envelopes_round_trip_through_json(spark, tmp_path):
    d = data_dir("odd")
    out = str(tmp_path / "env")
    jobs.batch_forecast_run(spark, "mdl-1007", "2025-07-01 00:00:00", f"{d}/forecast_requests.parquet",
                            f"{d}/model_registry.parquet", out, str(tmp_path / "rej"))
    expected = forecasts.prediction_export(spark, d)
    back = spark.read.schema(expected.schema).json(out)
    assert sorted(back.collect()) == sorted(expected.collect())


def test_saved_vocabularies_encode_later_rows_the_same_way(spark, tmp_path):
    from gridcast.operators import features as ft
    d = data_dir("odd")
    hist_path = str(tmp_path / "history")
    jobs.incident_history_run(spark, f"{d}/incidents.parquet", hist_path, str(tmp_path / "q"))
    jobs.feature_table_run(spark, hist_path, str(tmp_path / "ft"), str(tmp_path / "vocab"))
    vocab = jobs.load_vocabularies(spark, str(tmp_path / "vocab"))
    table = _read(spark, hist_path).drop("occurrence_month").where("location_ok")
    again = ft.encode(ft.feature_input(table), vocab)
    assert sorted(again.collect()) == sorted(_read(spark, str(tmp_path / "ft")).collect())
    # A label never seen when the vocabulary was made encodes as all zeros.
    unseen = spark.createDataFrame([("NOT A TYPE",)], "crime_type string")
    assert unseen.select(ft.one_hot("crime_type", vocab.values["crime_type"])).first()[0] == \
        [0] * len(vocab.values["crime_type"])


def test_a_correction_that_empties_a_month_leaves_no_old_row(spark, tmp_path):
    from gridcast.sources.tables import INCIDENTS
    row = spark.read.schema(INCIDENTS).parquet(f"{data_dir('odd')}/incidents.parquet").where("latitude is not null").limit(1)
    moved = (row.withColumn("occurred_at", F.expr("occurred_at - interval 400 days")).withColumn("latitude", F.lit(41.8))
             .withColumn("longitude", F.lit(-87.7)).withColumn("updated_at", F.expr("updated_at + interval 1 day")))
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    row.withColumn("latitude", F.lit(None).cast("double")).write.parquet(first)
    moved.write.parquet(second)
    hist_path, quar = str(tmp_path / "history"), str(tmp_path / "quarantine")
    jobs.incident_history_run(spark, first, hist_path, quar)
    assert _read(spark, quar).count() == 1
    jobs.incident_history_run(spark, second, hist_path, quar)
    assert [r.latitude for r in _read(spark, hist_path).collect()] == [41.8]
    assert spark.read.schema("incident_id long").parquet(quar).count() == 0


def test_emptying_a_month_leaves_other_months_files_alone(spark, tmp_path):
    from gridcast.sources.tables import INCIDENTS
    row = spark.read.schema(INCIDENTS).parquet(f"{data_dir('odd')}/incidents.parquet").limit(1)

    def deliver(name, updated, *incidents):
        # Times of occurrence made up for this test, one of them unknown.
        rows = [row.withColumn("incident_id", F.lit(i).cast("long")).withColumn("occurred_at", F.lit(at).cast("timestamp_ntz"))
                .withColumn("updated_at", F.lit(updated).cast("timestamp_ntz")) for i, at in incidents]
        for one in rows:
            one.write.mode("append").parquet(str(tmp_path / name))
        jobs.incident_history_run(spark, str(tmp_path / name), hist_path, str(tmp_path / "quarantine"))
        return {r.incident_id: r.occurred_at and r.occurred_at.month for r in _read(spark, hist_path).collect()}

    hist_path = str(tmp_path / "history")
    assert deliver("a", "2024-06-01", (1, "2024-01-05"), (2, "2024-02-05"), (3, "2024-03-05"), (4, None)) == {1: 1, 2: 2, 3: 3, 4: None}
    before = _partition_files(hist_path)
    assert deliver("b", "2024-06-02", (1, "2024-02-06")) == {1: 2, 2: 2, 3: 3, 4: None}
    after = _partition_files(hist_path)
    assert [p for p in before if before[p] == after[p]] == ["occurrence_month=2024-03", "occurrence_month=__HIVE_DEFAULT_PARTITION__"]
    assert deliver("c", "2024-06-03", (5, None)) == {1: 2, 2: 2, 3: 3, 4: None, 5: None}
    assert deliver("d", "2024-06-04", (4, "2024-03-01"), (5, "2024-03-01")) == {1: 2, 2: 2, 3: 3, 4: 3, 5: 3}


def test_a_model_trained_again_counts_as_registered_last(spark):
    import datetime as dt
    from gridcast.sources.registry import load_all_models, models_column
    from gridcast.sources.tables import MODEL_REGISTRY
    day = lambda n: dt.datetime(2025, 1, n)
    row = lambda name, w, n: (name, True, "{}", w, 0.0, 0.0, 0.0, 0.0, 0.0, day(n))
    rows = [row("m", 1.0, 2), row("m", 2.0, 3), row("m", 3.0, 1)] + [row(f"x{i}", 0.5, 1) for i in range(10_001)]
    table = spark.createDataFrame(rows, MODEL_REGISTRY)
    assert load_model(table, "m").intercept == 2.0
    models = load_all_models(table)
    assert len(models) == 10_002
    assert spark.range(1).select(F.size(models_column(models))).first()[0] == 10_002
