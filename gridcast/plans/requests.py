"""Queries over the request log: retries removed, validation verdicts and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import requests as rq
from gridcast.plans import sql_text as _q
from gridcast.plans.common import requests
from gridcast.sources.tables import read_table


def request_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request_id with how many copies the log carried."""
    return rq.dedupe_requests(read_table(spark, tables_dir, "forecast_requests"), with_copies=True)


def validate_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict, failing fields and effective horizon of every request, batch members included."""
    return rq.validate_points(requests(spark, tables_dir)).select("request_id", "is_valid", "errors",
                                                                  "horizon_days")


def validate_batches(spark: SparkSession, tables_dir: str, max_batch: int = rq.MAX_BATCH) -> DataFrame:
    """Member count, invalid members and verdict of every batch."""
    return rq.batch_verdicts(rq.batch_members(rq.validate_points(requests(spark, tables_dir))), max_batch)


def validate_grids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective horizon and resolution, verdict and failing fields of every grid request."""
    return rq.validate_grids(read_table(spark, tables_dir, "grid_requests")).select(
        "request_id", "horizon_days", "grid_resolution", "is_valid", "errors")


# ---- reference SQL (DuckDB) of what the queries return ------------------------------


REQUEST_DEDUPE_SQL = """SELECT *, CAST(count(*) AS INTEGER) AS n_copies FROM forecast_requests GROUP BY ALL"""

VALIDATE_POINTS_SQL = f"""SELECT request_id, len(errors) = 0 AS is_valid, errors, horizon AS horizon_days
FROM ({_q.VALIDATED})"""

VALIDATE_BATCHES_SQL = f"""SELECT batch_id, count(*) AS n_requests, count_if(len(errors) > 0) AS n_invalid,
  count(*) BETWEEN 1 AND 100 AND count_if(len(errors) > 0) = 0 AS is_valid
FROM ({_q.VALIDATED}) WHERE batch_id IS NOT NULL GROUP BY batch_id"""

VALIDATE_GRIDS_SQL = """SELECT request_id, h AS horizon_days, n AS grid_resolution, len(errors) = 0 AS is_valid, errors
FROM (SELECT request_id, CAST(COALESCE(horizon_days, 7) AS INTEGER) AS h,
        CAST(COALESCE(grid_resolution, 10) AS INTEGER) AS n, prediction_date FROM grid_requests) g,
LATERAL (SELECT list_filter([CASE WHEN prediction_date IS NULL THEN 'prediction_date' END,
                             CASE WHEN h NOT BETWEEN 1 AND 30 THEN 'horizon_days' END,
                             CASE WHEN n NOT BETWEEN 5 AND 50 THEN 'grid_resolution' END],
                            lambda x: x IS NOT NULL) AS errors)"""
