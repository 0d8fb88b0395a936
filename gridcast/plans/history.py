"""Queries over incident history: the current table, grid placement, training counts,
rasters, quarantine and revision reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.plans import sql_text as _q
from gridcast.operators import features as ft
from gridcast.operators import history as hist
from gridcast.plans.common import history
from gridcast.session import keep
from gridcast.settings import MODEL_GRID, RASTER_GRID
from gridcast.sources.tables import read_table


def incident_scan(spark: SparkSession, tables_dir: str, start: str = "2024-01-01",
                  end: str = "2024-12-31") -> DataFrame:
    """Delivered incident rows that occurred between ``start`` and ``end`` (inclusive)."""
    from gridcast.sources.incidents import scan_incidents
    from gridcast.sources.tables import table_path
    return scan_incidents(spark, table_path(tables_dir, "incidents"), start, end)


def incident_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current incident table: one row per incident, latest version, labels cleaned,
    with ``location_ok`` telling whether it can be placed on the grid."""
    return history(spark, tables_dir)


def grid_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = hist.current_history(read_table(spark, tables_dir, "incidents"),
                               columns=["latitude", "longitude"])
    return hist.grid_cells(cur, MODEL_GRID)


def _located_history(spark, tables_dir):
    return hist.current_history(read_table(spark, tables_dir, "incidents"),
                                columns=["occurred_at", "latitude", "longitude", "crime_count"])


def training_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.training_counts(_located_history(spark, tables_dir), MODEL_GRID)


def raster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.raster(_located_history(spark, tables_dir), RASTER_GRID)


def raster_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.raster_by_month(_located_history(spark, tables_dir), RASTER_GRID)


def raster_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.raster_month_change(raster_by_month(spark, tables_dir))


def incident_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = hist.current_history(read_table(spark, tables_dir, "incidents"),
                               columns=["latitude", "longitude", "crime_type", "source_month"])
    return hist.quarantine(cur, MODEL_GRID)


def incident_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.revisions(read_table(spark, tables_dir, "incidents"))


def usable_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current incidents with a usable location, with the columns that features are made of."""
    raw = read_table(spark, tables_dir, "incidents")
    return hist.current_history(raw, columns=ft.SOURCE_COLUMNS).where("location_ok")


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns that features are made of, checkpointed to the shared folder: vocabularies,
    encoding and fits read them several times, the deliveries once."""
    return keep(ft.feature_input(usable_incidents(spark, tables_dir)))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot crime type, location type and weekday of usable incidents, numeric columns
    and the target passed through."""
    feats = feature_rows(spark, tables_dir)
    return ft.encode(feats, ft.fit_vocabularies(feats))


# ---- reference SQL (DuckDB) of what the queries return ------------------------------

INCIDENT_SCAN_SQL = """SELECT * FROM incidents
WHERE occurred_at >= TIMESTAMP '2024-01-01 00:00:00' AND occurred_at < TIMESTAMP '2025-01-01 00:00:00'"""

INCIDENT_HISTORY_SQL = _q.CURRENT

GRID_CELL_SQL = f"""SELECT incident_id,
  CASE WHEN ok THEN {_q.lat_bin()} END AS lat_bin, CASE WHEN ok THEN {_q.lon_bin()} END AS lon_bin,
  CASE WHEN ok THEN {_q.lat_bin()} * 10 + {_q.lon_bin()} END AS cell_id, {_q.in_box()} AS in_box
FROM (SELECT *, {_q.finite('latitude')} AND {_q.finite('longitude')} AS ok
      FROM ({_q.latest(['latitude', 'longitude'])}))"""

TRAINING_COUNTS_SQL = _q.TRAINING

_LOCATED_50 = f"""SELECT {_q.lat_bin('latitude', 50)} AS lat_bin, {_q.lon_bin('longitude', 50)} AS lon_bin,
  strftime(occurred_at, '%Y-%m') AS month, crime_count
FROM ({_q.current(_q.LOCATED_COLUMNS)}) WHERE location_ok"""

RASTER_SQL = f"""WITH s AS (SELECT lat_bin, lon_bin, sum(crime_count) AS c FROM ({_LOCATED_50}) GROUP BY ALL)
SELECT CAST(a.a AS INTEGER) AS lat_bin, CAST(b.b AS INTEGER) AS lon_bin, CAST(COALESCE(s.c, 0) AS BIGINT) AS crime_count
FROM range(0, 50) AS a(a) CROSS JOIN range(0, 50) AS b(b) LEFT JOIN s ON s.lat_bin = a.a AND s.lon_bin = b.b"""

RASTER_BY_MONTH_SQL = f"""WITH s AS (SELECT month, lat_bin, lon_bin, sum(crime_count) AS c FROM ({_LOCATED_50}) GROUP BY ALL),
months AS (SELECT DISTINCT month FROM s)
SELECT m.month, CAST(a.a AS INTEGER) AS lat_bin, CAST(b.b AS INTEGER) AS lon_bin,
  CAST(COALESCE(s.c, 0) AS BIGINT) AS crime_count
FROM months m CROSS JOIN range(0, 50) AS a(a) CROSS JOIN range(0, 50) AS b(b)
LEFT JOIN s ON s.month = m.month AND s.lat_bin = a.a AND s.lon_bin = b.b"""

RASTER_MONTH_CHANGE_SQL = f"""WITH r AS ({RASTER_BY_MONTH_SQL})
SELECT cur.month, cur.lat_bin, cur.lon_bin, cur.crime_count AS current, prev.crime_count AS previous,
  cur.crime_count - prev.crime_count AS change
FROM r cur JOIN r prev
  ON prev.month = strftime(CAST(cur.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
 AND prev.lat_bin = cur.lat_bin AND prev.lon_bin = cur.lon_bin"""

INCIDENT_QUARANTINE_SQL = f"""SELECT incident_id, source_month, reasons FROM (
  SELECT incident_id, source_month, list_filter([
    CASE WHEN NOT ({_q.finite('latitude')} AND {_q.finite('longitude')}) THEN 'no_coordinates' END,
    CASE WHEN {_q.finite('latitude')} AND {_q.finite('longitude')} AND NOT {_q.in_box()} THEN 'outside_box' END,
    CASE WHEN crime_type IS NULL THEN 'no_crime_type' END], lambda x: x IS NOT NULL) AS reasons
  FROM ({_q.current(['latitude', 'longitude', 'crime_type', 'source_month'])}))
WHERE len(reasons) > 0"""

_COMPARED = ["case_number", "occurred_at", "block", "beat", "district", "crime_type", "description",
             "location_type", "latitude", "longitude", "arrest", "domestic", "crime_count"]
_ASC = _q.version_terms(None, "ASC NULLS FIRST")
_DESC = _q.version_terms(None, "DESC NULLS LAST")

INCIDENT_REVISIONS_SQL = f"""WITH v AS (SELECT DISTINCT * FROM incidents),
o AS (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY {_ASC}) AS r_first,
             row_number() OVER (PARTITION BY incident_id ORDER BY {_DESC}) AS r_last,
             count(*) OVER (PARTITION BY incident_id) AS n FROM v),
f AS (SELECT * FROM o WHERE r_first = 1 AND n >= 2),
l AS (SELECT * FROM o WHERE r_last = 1 AND n >= 2)
SELECT f.incident_id, CAST(f.n AS INTEGER) AS n_versions, f.updated_at AS first_updated_at,
  l.updated_at AS last_updated_at,
  list_filter([{", ".join(f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in _COMPARED)}],
              lambda x: x IS NOT NULL) AS changed_columns
FROM f JOIN l USING (incident_id)"""

_FEATURE_ROWS = f"""SELECT incident_id, crime_type, location_type, {_q.weekday('CAST(occurred_at AS DATE)')} AS day_of_week,
  latitude, longitude, CAST(hour(occurred_at) AS INTEGER) AS hour, CAST(month(occurred_at) AS INTEGER) AS month,
  crime_count
FROM ({_q.CURRENT}) WHERE location_ok"""

FEATURE_TABLE_SQL = f"""WITH f AS ({_FEATURE_ROWS}),
v AS (SELECT list_sort(list(DISTINCT crime_type) FILTER (WHERE crime_type IS NOT NULL)) AS ct,
             list_sort(list(DISTINCT location_type) FILTER (WHERE location_type IS NOT NULL)) AS lt,
             list_sort(list(DISTINCT day_of_week) FILTER (WHERE day_of_week IS NOT NULL)) AS dw FROM f)
SELECT f.incident_id,
  list_transform(v.ct, lambda x: CASE WHEN x = f.crime_type THEN 1 ELSE 0 END) AS crime_type_vec,
  list_transform(v.lt, lambda x: CASE WHEN x = f.location_type THEN 1 ELSE 0 END) AS location_type_vec,
  list_transform(v.dw, lambda x: CASE WHEN x = f.day_of_week THEN 1 ELSE 0 END) AS day_of_week_vec,
  f.latitude, f.longitude, f.hour, f.month, f.crime_count
FROM f, v"""
