"""Production jobs: read inputs with declared schemas, write results and quarantines.

Each job takes explicit input and output paths, so the same code runs against local
folders, HDFS or object storage. Outputs are written with overwrite (or dynamic partition
overwrite), so rerunning a job on the same inputs leaves the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gridcast.functions.calendar import month_text
from gridcast.operators import features as ft
from gridcast.operators import forecast as fc
from gridcast.operators import history as hist
from gridcast.operators.fit import fit_poisson
from gridcast.operators.requests import batch_rejects, dedupe_requests, validate_grids, validate_points
from gridcast.plans.forecasts import (batch_forecast, export_envelopes, grid_forecast, point_forecast,
                                      point_rejects)
from gridcast.plans.models import _split, backtest_metrics, fit_rate
from gridcast.plans.payloads import answers, without_redeliveries
from gridcast.session import checkpoint_root
from gridcast.settings import MODEL_GRID, RASTER_GRID
from gridcast.sources import registry as reg
from gridcast.sources.months import MONTH, exists, in_months, replace_months
from gridcast.sources.tables import read_path

def _model(spark, registry_path, model_id):
    return reg.load_model(read_path(spark, registry_path, "model_registry"), model_id)


def point_forecast_run(spark: SparkSession, model_id: str, as_of, requests_path: str, registry_path: str,
                       output_path: str, rejects_path: str, fmt: str = "parquet") -> None:
    """Forecast valid single requests; invalid ones go to ``rejects_path`` with reasons."""
    reqs = dedupe_requests(read_path(spark, requests_path, "forecast_requests", fmt))
    model = _model(spark, registry_path, model_id)
    point_forecast(reqs, model, as_of).write.mode("overwrite").parquet(output_path)
    point_rejects(reqs).write.mode("overwrite").parquet(rejects_path)


def batch_forecast_run(spark: SparkSession, model_id: str, as_of, requests_path: str, registry_path: str,
                       output_path: str, rejects_path: str, fmt: str = "parquet",
                       output_format: str = "json") -> None:
    """Score batches all-or-nothing; write one envelope per valid batch (JSON lines or
    Parquet) with predictions in submitted order, and refused batches with member count
    and reasons."""
    reqs = dedupe_requests(read_path(spark, requests_path, "forecast_requests", fmt))
    model = _model(spark, registry_path, model_id)
    env = export_envelopes(batch_forecast(reqs, model, as_of))
    env.write.mode("overwrite").format(output_format).save(output_path)
    batch_rejects(validate_points(reqs)).write.mode("overwrite").parquet(rejects_path)


def grid_forecast_run(spark: SparkSession, model_id: str, grid_requests_path: str, registry_path: str,
                      cells_path: str, matrices_path: str, rejects_path: str, fmt: str = "parquet") -> None:
    """Cell rows and one matrix result per valid grid request; invalid requests quarantined."""
    grids = read_path(spark, grid_requests_path, "grid_requests", fmt)
    model = _model(spark, registry_path, model_id)
    cells = grid_forecast(grids, model).drop("m").persist()
    cells.write.mode("overwrite").parquet(cells_path)
    fc.grid_matrix(cells).write.mode("overwrite").parquet(matrices_path)
    (validate_grids(grids).where(~F.col("is_valid"))
        .select("request_id", "prediction_date", "horizon_days", "grid_resolution", F.col("errors").alias("reasons"))
        .write.mode("overwrite").parquet(rejects_path))
    cells.unpersist()


def payload_forecast_run(spark: SparkSession, model_id: str, as_of, payloads_path: str, registry_path: str,
                         output_path: str, rejects_path: str, fmt: str = "parquet") -> None:
    """Answer raw point, batch and grid bodies: forecasts in one table, refused payloads with
    their reason in another."""
    payloads = without_redeliveries(read_path(spark, payloads_path, "request_payloads", fmt))
    with answers(payloads, _model(spark, registry_path, model_id), as_of) as (forecasts, refused):
        forecasts.write.mode("overwrite").parquet(output_path)
        refused.write.mode("overwrite").parquet(rejects_path)


def incident_history_run(spark: SparkSession, deliveries_path: str, history_path: str, quarantine_path: str,
                         fmt: str = "parquet") -> None:
    """Merge delivered monthly files into the current incident table.

    Exact repeats are dropped and each incident keeps its latest version. The table is
    partitioned by month of occurrence and written with dynamic partition overwrite: only
    the months holding a delivered incident (in its new or its previous version) are
    rewritten, so adding a month touches only the partitions it affects, and rerunning the
    same files rewrites them with the same rows. Incidents without a usable location are
    also written to ``quarantine_path`` with the reason.
    """
    checkpoint_root(spark)
    delivered = hist.current_history(read_path(spark, deliveries_path, "incidents", fmt))
    delivered = delivered.withColumn(MONTH, month_text("occurred_at"))
    if exists(spark, history_path):
        spark.catalog.refreshByPath(history_path)
        stored = spark.read.schema(delivered.schema).parquet(history_path)
        touched = stored.join(delivered.select("incident_id"), "incident_id", "left_semi")
        months = delivered.select(MONTH).union(touched.select(MONTH)).distinct().checkpoint(eager=True)
        affected = in_months(stored, months)
        both = affected.unionByName(delivered).drop(MONTH, "location_ok")
        merged = hist.current_history(both).withColumn(MONTH, month_text("occurred_at"))
    else:
        merged, months = delivered, delivered.select(MONTH).distinct()
    merged = merged.checkpoint(eager=True)
    replace_months(merged, months, history_path)
    finite = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    reason = F.when(~finite | F.isnan("latitude") | F.isnan("longitude"), F.lit("no_coordinates")) \
              .otherwise(F.lit("outside_box"))
    bad = merged.where(~F.col("location_ok")).select("incident_id", "source_month", reason.alias("reason"), MONTH)
    replace_months(bad, months, quarantine_path)


def _history(spark, history_path):
    spark.catalog.refreshByPath(history_path)
    return spark.read.parquet(history_path).drop(MONTH)


def raster_run(spark: SparkSession, history_path: str, output_path: str) -> None:
    hist.raster(_history(spark, history_path), RASTER_GRID).write.mode("overwrite").parquet(output_path)


def training_run(spark: SparkSession, history_path: str, registry_path: str, model_id: str,
                 model_version: str, alpha: float = 1.0, trained_at: dt.datetime | None = None) -> dict:
    """Fit the penalised Poisson model on the history's training counts and register it.

    Appends one registry row: coefficients, artifact flag and metadata (version, name, type,
    features, trained_at and training metrics). An all-zero target raises and registers
    nothing.
    """
    checkpoint_root(spark)
    tc = hist.training_counts(_history(spark, history_path), MODEL_GRID).checkpoint(eager=True)
    fit = fit_poisson(tc, alpha=alpha)
    m = backtest_metrics(tc, fit_rate(fit)).first()
    reg.register_fit(spark, fit, registry_path, model_id, model_version, {"deviance": m["deviance"], "mae": m["mae"]}, trained_at)
    return {"model_id": model_id, **fit.coefficients(), "n_rows": fit.n_rows}


def backtest_run(spark: SparkSession, history_path: str, output_path: str, model_version: str,
                 cut_date: str = "2025-01-01", alpha: float = 1.0) -> None:
    """Fit before the cut date, score from it on, and write the metrics with the version."""
    checkpoint_root(spark)
    tc = hist.training_counts(_history(spark, history_path), MODEL_GRID).checkpoint(eager=True)
    train, test = _split(tc, cut_date)
    fit = fit_poisson(train, alpha=alpha)
    out = backtest_metrics(test, fit_rate(fit)).select(
        F.lit(model_version).alias("model_version"), F.lit(cut_date).cast("date").alias("cut_date"),
        F.lit(alpha).alias("alpha"), F.lit(fit.n_rows).cast("bigint").alias("n_train"), "*")
    out.write.mode("overwrite").parquet(output_path)


def feature_table_run(spark: SparkSession, history_path: str, output_path: str, vocabulary_path: str) -> None:
    """Write the one-hot feature table and the vocabularies needed to encode later data."""
    feats = ft.feature_input(_history(spark, history_path).where("location_ok"))
    vocab = ft.fit_vocabularies(feats)
    ft.encode(feats, vocab).write.mode("overwrite").parquet(output_path)
    spark.createDataFrame([(vocab.to_json(),)], "vocabularies string").coalesce(1) \
        .write.mode("overwrite").text(vocabulary_path)


def load_vocabularies(spark: SparkSession, vocabulary_path: str) -> ft.Vocabularies:
    return ft.Vocabularies.from_json(spark.read.text(vocabulary_path).first()[0])

