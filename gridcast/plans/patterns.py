"""Patterns in the incident history that a model of equal cells and independent days misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import areas
from gridcast.operators import near_repeats as nr
from gridcast.operators.changes import change_points
from gridcast.operators.history import current_history, raster
from gridcast.operators.requests import validate_areas
from gridcast.plans import sql_text as _q
from gridcast.plans.history import RASTER_SQL
from gridcast.plans.models import training_table
from gridcast.settings import RASTER_GRID
from gridcast.sources.tables import read_table


def near_repeat_report(spark: SparkSession, tables_dir: str, max_metres: float = 200.0, max_days: float = 14.0) -> DataFrame:
    """How often incidents of each crime type follow each other closely in space and time."""
    incidents = current_history(read_table(spark, tables_dir, "incidents"), columns=[*_q.LOCATED_COLUMNS, "crime_type"])
    return nr.near_repeats(incidents.where("location_ok and crime_type is not null"), max_metres, max_days)


def adaptive_grid(spark: SparkSession, tables_dir: str, max_incidents: int = 500, max_level: int = 12) -> DataFrame:
    """The city box in cells that are small where incidents are dense and large where they are rare."""
    incidents = current_history(read_table(spark, tables_dir, "incidents"), columns=_q.LOCATED_COLUMNS)
    return areas.adaptive_grid(incidents, max_incidents, max_level)


def cell_change_points(spark: SparkSession, tables_dir: str, penalty: float | None = None) -> DataFrame:
    """Runs of days on which a cell's level of offences stayed the same."""
    return change_points(training_table(spark, tables_dir), penalty)


def area_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offences that history holds for each requested area, to set beside its forecast."""
    incidents = current_history(read_table(spark, tables_dir, "incidents"), columns=_q.LOCATED_COLUMNS)
    valid = validate_areas(read_table(spark, tables_dir, "area_requests")).where("is_valid")
    return areas.area_sums(valid, raster(incidents), RASTER_GRID)


# ---- reference SQL (DuckDB) of what the queries return ------------------------------

NEAR_REPEAT_SQL = f"""WITH i AS (SELECT incident_id, crime_type, occurred_at, latitude * 111320 AS y,
    longitude * 111320 * cos(radians(41.83::DOUBLE)) AS x
  FROM ({_q.CURRENT}) WHERE location_ok AND crime_type IS NOT NULL),
pairs AS (SELECT a.crime_type, a.incident_id AS a, b.incident_id AS b
  FROM i a JOIN i b ON a.crime_type = b.crime_type AND a.incident_id < b.incident_id
   AND abs(epoch_us(a.occurred_at) - epoch_us(b.occurred_at)) <= 14 * 86400000000
   AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 200 ** 2),
per_type AS (SELECT crime_type, count(*) AS n_pairs FROM pairs GROUP BY crime_type),
involved AS (SELECT crime_type, count(*) AS n FROM (SELECT crime_type, a FROM pairs UNION SELECT crime_type, b FROM pairs) GROUP BY crime_type)
SELECT crime_type, count(*) AS n_incidents, COALESCE(any_value(n_pairs), 0) AS n_pairs, COALESCE(any_value(n), 0) AS n_involved,
  COALESCE(any_value(n), 0) / count(*) AS involved_share
FROM i LEFT JOIN per_type USING (crime_type) LEFT JOIN involved USING (crime_type) GROUP BY crime_type"""

_FINE = f"""SELECT CAST(greatest(0, least(4095, floor((latitude - {_q.dbl(41.64)}) / ({_q.dbl(42.02)} - {_q.dbl(41.64)}) * 4096))) AS INTEGER) AS lat,
  CAST(greatest(0, least(4095, floor((longitude - {_q.dbl(-87.94)}) / ({_q.dbl(-87.52)} - {_q.dbl(-87.94)}) * 4096))) AS INTEGER) AS lon, crime_count
FROM ({_q.current(_q.LOCATED_COLUMNS)}) WHERE location_ok"""

ADAPTIVE_GRID_SQL = f"""WITH cells AS (SELECT l.l AS level, lat // (1 << (12 - l.l)) AS lat_bin, lon // (1 << (12 - l.l)) AS lon_bin,
    count(*) AS n, COALESCE(sum(crime_count), 0) AS c FROM ({_FINE}), range(0, 13) AS l(l) GROUP BY ALL),
standing AS (SELECT 0 AS level, 0 AS lat_bin, 0 AS lon_bin
  UNION ALL SELECT level + 1, lat_bin * 2 + a.a, lon_bin * 2 + b.b FROM cells, range(0, 2) AS a(a), range(0, 2) AS b(b) WHERE n > 500 AND level < 12)
SELECT CAST(level AS INTEGER) AS level, CAST(lat_bin AS INTEGER) AS lat_bin, CAST(lon_bin AS INTEGER) AS lon_bin,
  COALESCE(n, 0) AS n_incidents, CAST(COALESCE(c, 0) AS BIGINT) AS crime_count
FROM standing LEFT JOIN cells USING (level, lat_bin, lon_bin) WHERE COALESCE(n, 0) <= 500 OR level = 12"""

_REACH = "radius_km / (111.32::DOUBLE * cos(radians(center_latitude)))"

AREA_HISTORY_SQL = f"""WITH a AS (SELECT request_id, {_q.lat_bin('(center_latitude - radius_km / 111.32::DOUBLE)', 50)} AS lat_from,
    {_q.lat_bin('(center_latitude + radius_km / 111.32::DOUBLE)', 50)} AS lat_to,
    {_q.lon_bin(f'(center_longitude - {_REACH})', 50)} AS lon_from, {_q.lon_bin(f'(center_longitude + {_REACH})', 50)} AS lon_to
  FROM area_requests WHERE {_q.in_box('center_latitude', 'center_longitude')} AND radius_km >= 0 AND {_q.finite('radius_km')}
    AND grid_size >= 1 AND hour BETWEEN 0 AND 23 AND day_of_week BETWEEN 0 AND 6 AND month BETWEEN 1 AND 12)
SELECT a.*, CAST(count(*) AS INTEGER) AS n_cells, CAST(sum(crime_count) AS BIGINT) AS crime_count
FROM a JOIN ({RASTER_SQL}) r ON lat_bin BETWEEN lat_from AND lat_to AND lon_bin BETWEEN lon_from AND lon_to GROUP BY ALL"""
