"""Catch-up runs: process everything delivered so far with a streaming job and return its
result table. The same jobs run continuously with a processing-time trigger; a catch-up run
(``availableNow``) is how a scheduled deployment drains its backlog, and how the jobs are
checked against their batch counterparts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.plans import sql_text as _q
from gridcast.plans.common import DEFAULT_AS_OF, registry
from gridcast.plans.forecasts import POINT_FORECAST_SQL
from gridcast.plans.history import RASTER_SQL
from gridcast.plans.models import FORECAST_VS_ACTUAL_SQL
from gridcast.plans.payloads import PAYLOAD_REJECTS_SQL
from gridcast.session import work_path
from gridcast.settings import DEFAULT_MODEL_ID
from gridcast.sources.registry import load_model
from gridcast.streaming import jobs, results, watch
from gridcast.streaming.io import table_glob


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_forecast_job(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL_ID,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    model = load_model(registry(spark, tables_dir), model_id)
    root = work_path(spark, "forecast-stream")
    _run(jobs.forecast_stream(spark, table_glob(tables_dir, "forecast_requests"), model, as_of,
                              f"{root}/forecasts", f"{root}/rejects", f"{root}/checkpoint"))
    return results.forecasts_from_log(spark, f"{root}/forecasts")


def streaming_request_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_path(spark, "request-dedupe")
    _run(jobs.request_dedupe_stream(spark, table_glob(tables_dir, "forecast_requests"), f"{root}/out",
                                    f"{root}/checkpoint"))
    return results.deduped_requests(spark, f"{root}/out")


def streaming_risk_alerts(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL_ID,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    model = load_model(registry(spark, tables_dir), model_id)
    root = work_path(spark, "risk-alerts")
    _run(jobs.risk_alert_stream(spark, table_glob(tables_dir, "forecast_requests"), model, as_of,
                                f"{root}/out", f"{root}/checkpoint"))
    return results.alerts(spark, f"{root}/out")


def streaming_payload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_path(spark, "payload-rejects")
    _run(jobs.payload_reject_stream(spark, table_glob(tables_dir, "request_payloads"), f"{root}/out",
                                    f"{root}/checkpoint"))
    return results.payload_quarantine(spark, f"{root}/out")


def streaming_payload_forecast_job(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL_ID,
                                   as_of=DEFAULT_AS_OF) -> DataFrame:
    model = load_model(registry(spark, tables_dir), model_id)
    root = work_path(spark, "payload-forecasts")
    _run(jobs.payload_forecast_stream(spark, table_glob(tables_dir, "request_payloads"), model, as_of,
                                      f"{root}/forecasts", f"{root}/rejects", f"{root}/checkpoint"))
    return results.payload_forecasts_from_log(spark, f"{root}/forecasts")


def streaming_incident_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_path(spark, "incident-upsert")
    _run(jobs.incident_upsert_stream(spark, table_glob(tables_dir, "incidents"), f"{root}/log",
                                     f"{root}/checkpoint"))
    return results.history_from_log(spark, f"{root}/log")


def _contributions(spark: SparkSession, tables_dir: str) -> str:
    root = work_path(spark, "incident-contributions")
    _run(jobs.incident_contribution_stream(spark, table_glob(tables_dir, "incidents"), f"{root}/log",
                                           f"{root}/checkpoint"))
    return f"{root}/log"


def streaming_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_path(spark, "cell-counts")
    _run(jobs.cell_count_stream(spark, table_glob(tables_dir, "incidents"), f"{root}/out", f"{root}/checkpoint"))
    return results.cell_counts(spark, f"{root}/out")


def streaming_raster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.raster_from_log(spark, _contributions(spark, tables_dir))


def streaming_late_incidents(spark: SparkSession, tables_dir: str, threshold_days: float = 30.0) -> DataFrame:
    root = work_path(spark, "first-deliveries")
    _run(jobs.first_delivery_stream(spark, table_glob(tables_dir, "incidents"), f"{root}/log",
                                    f"{root}/checkpoint"))
    return results.late_incidents_from_log(spark, f"{root}/log", threshold_days)


def streaming_windowed_counts(spark: SparkSession, tables_dir: str, wait_days: int = 30) -> DataFrame:
    root = work_path(spark, "windowed-counts")
    _run(jobs.windowed_count_stream(spark, table_glob(tables_dir, "incidents"), f"{root}/out",
                                    f"{root}/checkpoint", wait_days))
    return results.windowed_counts(spark, f"{root}/out")


def streaming_silent_beats(spark: SparkSession, tables_dir: str, silence_days: int = 14) -> DataFrame:
    root = work_path(spark, "silent-beats")
    _run(watch.silent_beats_stream(spark, table_glob(tables_dir, "incidents"), f"{root}/out", f"{root}/checkpoint", silence_days))
    return watch.silent_beats(spark, f"{root}/out")


def streaming_forecast_accuracy(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL_ID,
                                grace_days: int = 14) -> DataFrame:
    root = work_path(spark, "forecast-accuracy")
    model = load_model(registry(spark, tables_dir), model_id)
    _run(watch.asked_forecasts_stream(spark, table_glob(tables_dir, "forecast_requests"), model, f"{root}/out", f"{root}/asked"))
    _run(watch.accuracy_stream(spark, table_glob(tables_dir, "incidents"), f"{root}/out", f"{root}/settled", grace_days))
    return watch.forecast_accuracy(spark, f"{root}/out", grace_days)


# ---- reference SQL (DuckDB): a drained stream equals these batch results ------------

STREAMING_FORECAST_SQL = POINT_FORECAST_SQL

STREAMING_REQUEST_DEDUPE_SQL = "SELECT DISTINCT * FROM forecast_requests"

STREAMING_RISK_ALERTS_SQL = f"""SELECT request_id, cell_id, prediction_date, predicted_count, confidence_upper, model_version
FROM ({POINT_FORECAST_SQL}) WHERE risk_level = 'critical'"""

STREAMING_INCIDENT_UPSERT_SQL = f"""SELECT incident_id, updated_at, crime_type, location_type, latitude, longitude, arrest,
  crime_count, location_ok FROM ({_q.CURRENT})"""

STREAMING_CELL_COUNTS_SQL = f"""SELECT cell_id, incident_date, CAST(COALESCE(sum(crime_count), 0) AS BIGINT) AS crime_count
FROM ({_q.LOCATED}) GROUP BY ALL"""

STREAMING_RASTER_SQL = f"SELECT * FROM ({RASTER_SQL}) WHERE crime_count > 0"

STREAMING_LATE_INCIDENTS_SQL = f"""SELECT incident_id, occurred_at, updated_at,
  (epoch_us(updated_at) - epoch_us(occurred_at)) / 86400000000::DOUBLE AS delay_days, source_month
FROM ({_q.first(['occurred_at', 'updated_at'])}) WHERE epoch_us(updated_at) - epoch_us(occurred_at) > 30 * 86400000000"""

STREAMING_PAYLOAD_REJECTS_SQL = PAYLOAD_REJECTS_SQL

STREAMING_SILENT_BEATS_SQL = """SELECT beat, updated_at AS last_report_at, updated_at + INTERVAL 14 DAY AS alert_at
FROM (SELECT *, lead(updated_at) OVER (PARTITION BY beat ORDER BY updated_at) AS next, max(updated_at) OVER () AS newest
      FROM (SELECT DISTINCT beat, updated_at FROM incidents))
WHERE (next IS NULL OR next > updated_at + INTERVAL 14 DAY) AND newest > updated_at + INTERVAL 14 DAY"""

STREAMING_FORECAST_ACCURACY_SQL = f"""WITH f AS (SELECT s.*, v.confidence_lower AS lo, v.confidence_upper AS hi,
    CAST(s.prediction_date + s.horizon_days + 14 AS TIMESTAMP) AS settled_at
  FROM ({FORECAST_VS_ACTUAL_SQL}) s JOIN ({POINT_FORECAST_SQL}) v USING (request_id)),
near AS (SELECT DISTINCT f.request_id, i.incident_id FROM f JOIN incidents i
  ON i.occurred_at >= f.prediction_date AND i.occurred_at < f.prediction_date + f.horizon_days),
known AS (SELECT f.request_id, f.cell_id, f.prediction_date, f.horizon_days, i.*, row_number() OVER (
    PARTITION BY f.request_id, i.incident_id ORDER BY {_q.version_terms(_q.LOCATED_COLUMNS, 'DESC NULLS LAST')}) AS k
  FROM near JOIN f USING (request_id) JOIN incidents i USING (incident_id) WHERE i.updated_at < f.settled_at),
actual AS (SELECT request_id, CAST(sum(crime_count) AS BIGINT) AS n FROM known
  WHERE k = 1 AND {_q.in_box()} AND {_q.lat_bin()} * 10 + {_q.lon_bin()} = cell_id
    AND occurred_at >= prediction_date AND occurred_at < prediction_date + horizon_days GROUP BY request_id)
SELECT request_id, cell_id, settled_at, predicted_count, COALESCE(n, 0) AS actual_count,
  COALESCE(n, 0) BETWEEN lo AND hi AS within_interval, risk_level
FROM f LEFT JOIN actual USING (request_id) WHERE settled_at <= (SELECT max(updated_at) FROM incidents)"""
