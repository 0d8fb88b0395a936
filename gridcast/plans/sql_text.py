"""Pieces of reference SQL (DuckDB dialect) shared by the queries' SQL statements.

The statements state in plain SQL what each query returns, over the service's tables
registered as views under their own names; the tests run them with DuckDB and compare.
Literals are written as DOUBLE (``41.64::DOUBLE``): a bare ``41.64`` is DECIMAL in DuckDB,
and 42.02 - 41.64 must be the double 0.38000000000000256 as in the service.
"""

from __future__ import annotations

from gridcast.operators.history import LABELS, version_order
from gridcast.settings import DEFAULT_MODEL_ID, FEATURES


def dbl(v: float) -> str:
    return f"({v!r})::DOUBLE"


def finite(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}) AND NOT isinf({x}))"


def in_box(lat: str = "latitude", lon: str = "longitude") -> str:
    return (f"({finite(lat)} AND {finite(lon)} AND {lat} BETWEEN {dbl(41.64)} AND {dbl(42.02)}"
            f" AND {lon} BETWEEN {dbl(-87.94)} AND {dbl(-87.52)})")


def bin_of(x: str, lo: float, hi: float, n: int) -> str:
    return (f"CAST(greatest(0, least({n - 1}, floor(({x} - {dbl(lo)}) / ({dbl(hi)} - {dbl(lo)})"
            f" * {float(n)!r}::DOUBLE))) AS INTEGER)")


def lat_bin(x: str = "latitude", n: int = 10) -> str:
    return bin_of(x, 41.64, 42.02, n)


def lon_bin(x: str = "longitude", n: int = 10) -> str:
    return bin_of(x, -87.94, -87.52, n)


def label(c: str) -> str:
    return rf"NULLIF(upper(regexp_replace({c}, '^\s+|\s+$', '', 'g')), '')"


def weekday(d: str) -> str:
    return f"CAST(isodow({d}) - 1 AS INTEGER)"


def rate(m: str, lat_b: str, lon_b: str, dow: str, month: str, hour: str = "12") -> str:
    return (f"exp({m}.intercept + {m}.w_lat_bin * {lat_b} + {m}.w_lon_bin * {lon_b}"
            f" + {m}.w_day_of_week * {dow} + {m}.w_month * {month} + {m}.w_hour * CAST({hour} AS DOUBLE))")


def round_count(x: str) -> str:
    return f"CAST(printf('%.2f', {x}) AS DOUBLE)"


def round_interval(x: str) -> str:
    return f"(round_even(({x}) * 100::DOUBLE, 0) / 100::DOUBLE)"


def risk(x: str) -> str:
    return (f"CASE WHEN {x} < 5 THEN 'low' WHEN {x} < 15 THEN 'medium' WHEN {x} < 30 THEN 'high'"
            f" ELSE 'critical' END")


def version_terms(columns, direction: str) -> str:
    """ORDER BY terms of the version order: labels cleaned, their raw text last."""
    order = version_order(columns)
    terms = [label(c) if c in LABELS else c for c in order] + [c for c in LABELS if c in order]
    return ", ".join(f"{t} {direction}" for t in terms)


def latest(columns=None) -> str:
    """Latest version of each incident, ties ordered as the query that reads ``columns`` does."""
    order = version_terms(columns, "DESC NULLS LAST")
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY {order}) AS rn FROM incidents)
WHERE rn = 1"""


def first(columns=None) -> str:
    """First delivery of each incident (least version)."""
    order = version_terms(columns, "ASC NULLS FIRST")
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY {order}) AS rn FROM incidents)
WHERE rn = 1"""


def current(columns=None) -> str:
    """The current incident table (labels cleaned, ``location_ok``)."""
    return f"""SELECT incident_id, case_number, occurred_at, updated_at, block, beat, district,
  {label('crime_type')} AS crime_type, description, {label('location_type')} AS location_type,
  latitude, longitude, arrest, domestic, crime_count, source_month,
  {in_box()} AS location_ok
FROM ({latest(columns)})"""


# Columns read by the queries over located incidents.
LOCATED_COLUMNS = ["occurred_at", "latitude", "longitude", "crime_count"]

CURRENT = current()

# Current incidents with a usable location, binned on the 10 x 10 grid.
LOCATED = f"""SELECT *, {lat_bin()} AS lat_bin, {lon_bin()} AS lon_bin,
  {lat_bin()} * 10 + {lon_bin()} AS cell_id, CAST(occurred_at AS DATE) AS incident_date
FROM ({current(LOCATED_COLUMNS)}) WHERE location_ok"""

# Dense training counts: every cell and day of the span, zeros included.
TRAINING = f"""WITH loc AS ({LOCATED}),
daily AS (SELECT cell_id, incident_date, COALESCE(SUM(crime_count), 0) AS crime_count
          FROM loc GROUP BY ALL),
span AS (SELECT MIN(incident_date) AS d0, MAX(incident_date) AS d1 FROM loc),
frame AS (SELECT CAST(c.cell_id AS INTEGER) AS cell_id, CAST(d.d AS DATE) AS incident_date
          FROM span, range(0, 100) AS c(cell_id), generate_series(span.d0, span.d1, INTERVAL 1 DAY) AS d(d))
SELECT f.cell_id, f.incident_date, CAST(f.cell_id // 10 AS INTEGER) AS lat_bin,
  CAST(f.cell_id % 10 AS INTEGER) AS lon_bin, {weekday('f.incident_date')} AS day_of_week,
  CAST(month(f.incident_date) AS INTEGER) AS month, 12 AS hour,
  CAST(COALESCE(daily.crime_count, 0) AS BIGINT) AS crime_count
FROM frame f LEFT JOIN daily USING (cell_id, incident_date)"""

# Resolved models: coefficients (baseline without artifact) and catalog version.
MODELS = f"""SELECT model_id,
  CASE WHEN has_artifact THEN intercept ELSE ln(5::DOUBLE) END AS intercept,
  {", ".join(f"CASE WHEN has_artifact THEN w_{f} ELSE 0::DOUBLE END AS w_{f}" for f in FEATURES)},
  CASE WHEN NOT has_artifact THEN 'baseline_v1'
       WHEN metadata_json IS NOT NULL AND json_valid(metadata_json) AND json_type(metadata_json) = 'OBJECT'
       THEN COALESCE(json_extract_string(metadata_json, '$.version'), 'unknown')
       ELSE 'unknown' END AS model_version
FROM model_registry"""


def model(model_id: str = DEFAULT_MODEL_ID) -> str:
    return f"SELECT * FROM ({MODELS}) WHERE model_id = '{model_id}'"


# Distinct requests and their validity.
REQUESTS = "SELECT DISTINCT * FROM forecast_requests"

VALIDATED = f"""SELECT *, list_filter([
    CASE WHEN NOT ({finite('latitude')} AND latitude BETWEEN {dbl(41.64)} AND {dbl(42.02)}) THEN 'latitude' END,
    CASE WHEN NOT ({finite('longitude')} AND longitude BETWEEN {dbl(-87.94)} AND {dbl(-87.52)}) THEN 'longitude' END,
    CASE WHEN prediction_date IS NULL THEN 'prediction_date' END,
    CASE WHEN horizon_days IS NOT NULL AND horizon_days NOT BETWEEN 1 AND 30 THEN 'horizon_days' END
  ], lambda x: x IS NOT NULL) AS errors,
  CAST(COALESCE(horizon_days, 7) AS INTEGER) AS horizon
FROM ({REQUESTS})"""

SCORED = f"""SELECT v.*, {lat_bin()} AS lat_bin, {lon_bin()} AS lon_bin,
  {lat_bin()} * 10 + {lon_bin()} AS cell_id,
  {rate('m', lat_bin(), lon_bin(), weekday('prediction_date'), 'month(prediction_date)')} * v.horizon AS mu,
  m.model_version
FROM ({VALIDATED}) v, ({model()}) m
WHERE len(v.errors) = 0"""

FORECAST_COLUMNS = f"""request_id, latitude, longitude, cell_id, prediction_date,
  {round_count('mu')} AS predicted_count,
  {round_interval('greatest(0::DOUBLE, mu - 1.96::DOUBLE * sqrt(mu))')} AS confidence_lower,
  {round_interval('mu + 1.96::DOUBLE * sqrt(mu)')} AS confidence_upper,
  {risk('mu')} AS risk_level, model_version,
  TIMESTAMP '2025-07-01 00:00:00' AS prediction_timestamp"""

VALID_GRIDS = """SELECT request_id, prediction_date, CAST(COALESCE(horizon_days, 7) AS INTEGER) AS horizon_days,
  CAST(COALESCE(grid_resolution, 10) AS INTEGER) AS grid_resolution
FROM grid_requests
WHERE prediction_date IS NOT NULL AND COALESCE(horizon_days, 7) BETWEEN 1 AND 30
  AND COALESCE(grid_resolution, 10) BETWEEN 5 AND 50"""

GRID_CELLS = f"""SELECT g.request_id, CAST(a.a AS INTEGER) AS lat_bin, CAST(b.b AS INTEGER) AS lon_bin,
  g.prediction_date, g.horizon_days, g.grid_resolution,
  {rate('m', 'a.a', 'b.b', weekday('g.prediction_date'), 'month(g.prediction_date)')} * g.horizon_days AS mu,
  m.model_version
FROM ({VALID_GRIDS}) g, ({model()}) m, range(0, g.grid_resolution) AS a(a), range(0, g.grid_resolution) AS b(b)"""
