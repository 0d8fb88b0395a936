"""Forecast queries over the request tables: points, batches, grids, lattices and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.calendar import month_text
from gridcast.operators import forecast as fc
from gridcast.operators.requests import (single_requests, valid_batch_members, validate_areas,
                                         validate_grids, validate_points)
from gridcast.plans import sql_text as _q
from gridcast.plans.common import DEFAULT_AS_OF, registry, requests
from gridcast.settings import DEFAULT_MODEL_ID, MAX_BATCH
from gridcast.sources import registry as reg
from gridcast.sources.tables import read_table

POINT_OUTPUT = ["request_id", "latitude", "longitude", "cell_id", "prediction_date", "predicted_count",
                "confidence_lower", "confidence_upper", "risk_level", "model_version",
                "prediction_timestamp"]
BATCH_OUTPUT = ["batch_id", "request_id", "pos"] + POINT_OUTPUT[1:]


def point_forecast(reqs: DataFrame, model: reg.ScoringModel, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Forecasts of valid single requests (deduplicated input)."""
    valid = validate_points(single_requests(reqs)).where("is_valid")
    return fc.stamp(fc.score_points(valid, model), as_of).select(*POINT_OUTPUT)


def point_rejects(reqs: DataFrame) -> DataFrame:
    """Single requests that fail validation, with the failing fields."""
    return (validate_points(single_requests(reqs)).where(~F.col("is_valid"))
            .select("request_id", "latitude", "longitude", "prediction_date", "horizon_days",
                    F.col("errors").alias("reasons")))


def batch_forecast(reqs: DataFrame, model: reg.ScoringModel, as_of=DEFAULT_AS_OF,
                   max_batch: int = MAX_BATCH) -> DataFrame:
    """Forecasts of every member of a batch that is scored whole."""
    members = valid_batch_members(validate_points(reqs), max_batch)
    return fc.stamp(fc.score_points(members, model), as_of).select(*BATCH_OUTPUT)


def export_envelopes(batch_rows: DataFrame) -> DataFrame:
    """One envelope per batch: predictions ordered by pos then request_id (at most max_batch)."""
    item = F.struct("pos", "request_id", F.struct(*fc.POINT_COLUMNS).alias("p"))
    env = batch_rows.groupBy("batch_id", "model_version", "prediction_timestamp").agg(
        F.array_sort(F.collect_list(item)).alias("items"))
    return env.select("batch_id", F.size("items").cast("int").alias("n_predictions"),
                      F.transform("items", lambda x: x["p"]).alias("predictions"),
                      "model_version", "prediction_timestamp")


def grid_forecast(grid_requests: DataFrame, model: reg.ScoringModel) -> DataFrame:
    """Cell rows of every valid grid request, with the unrounded count ``m`` kept."""
    return fc.score_grid(validate_grids(grid_requests).where("is_valid"), model)


# ---- query functions of (spark, tables_dir) -------------------------------------------


def point_forecast_job(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL_ID,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    model = reg.load_model(registry(spark, tables_dir), model_id)
    return point_forecast(requests(spark, tables_dir), model, as_of)


def batch_forecast_job(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL_ID,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    model = reg.load_model(registry(spark, tables_dir), model_id)
    return batch_forecast(requests(spark, tables_dir), model, as_of)


def horizon_day_forecasts(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Every valid request's horizon day by day, beside the first day's rate times the horizon:
    the ratio of both totals tells what that shortcut costs."""
    model = reg.load_model(registry(spark, tables_dir), model_id)
    return fc.score_horizon_days(validate_points(requests(spark, tables_dir)).where("is_valid"), model)


def prediction_export(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL_ID,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    return export_envelopes(batch_forecast_job(spark, tables_dir, model_id, as_of))


def forecast_risk_summary(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL_ID,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Forecasts per risk level and prediction month, over single requests and valid batches."""
    model = reg.load_model(registry(spark, tables_dir), model_id)
    reqs = requests(spark, tables_dir)
    cols = ["prediction_date", "risk_level", "predicted_count", "confidence_upper"]
    rows = point_forecast(reqs, model, as_of).select(*cols).unionByName(
        batch_forecast(reqs, model, as_of).select(*cols))
    return (rows.groupBy(month_text("prediction_date").alias("month"), "risk_level")
                .agg(F.count(F.lit(1)).alias("n_forecasts"),
                     F.sum("predicted_count").alias("total_predicted"),
                     F.avg("confidence_upper").alias("mean_upper")))


def grid_forecast_job(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    model = reg.load_model(registry(spark, tables_dir), model_id)
    return grid_forecast(read_table(spark, tables_dir, "grid_requests"), model).drop("m")


def grid_matrix(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    return fc.grid_matrix(grid_forecast_job(spark, tables_dir, model_id))


def top_risk_cells(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL_ID,
                   k: int = 5) -> DataFrame:
    model = reg.load_model(registry(spark, tables_dir), model_id)
    return fc.top_cells(grid_forecast(read_table(spark, tables_dir, "grid_requests"), model), k)


def grid_risk_counts(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    return fc.risk_counts(grid_forecast_job(spark, tables_dir, model_id))


def grid_rescaled(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    model = reg.load_model(registry(spark, tables_dir), model_id)
    valid = validate_grids(read_table(spark, tables_dir, "grid_requests")).where("is_valid")
    return fc.score_grid_rescaled(valid, model)


def area_forecast_job(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    model = reg.load_model(registry(spark, tables_dir), model_id)
    valid = validate_areas(read_table(spark, tables_dir, "area_requests")).where("is_valid")
    return fc.score_area(valid, model)


def score_stored_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rate of every valid request under every registered model."""
    models = reg.load_all_models(registry(spark, tables_dir))
    valid = validate_points(requests(spark, tables_dir)).where("is_valid")
    feats = fc.calendar_features(valid)
    return (fc.score_with_models(feats, reg.models_column(models))
              .select("request_id", "model_id", "rate", "model_version"))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.calendar_features(requests(spark, tables_dir))


def model_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.model_catalog(registry(spark, tables_dir))


def model_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.model_info(registry(spark, tables_dir))


# ---- reference SQL (DuckDB) of what the queries return ------------------------------


POINT_FORECAST_SQL = f"SELECT {_q.FORECAST_COLUMNS} FROM ({_q.SCORED}) WHERE batch_id IS NULL"

_VALID_BATCHES = f"""SELECT batch_id FROM ({_q.VALIDATED}) WHERE batch_id IS NOT NULL
GROUP BY batch_id HAVING count(*) BETWEEN 1 AND 100 AND count_if(len(errors) > 0) = 0"""

BATCH_FORECAST_SQL = f"""SELECT batch_id, pos, {_q.FORECAST_COLUMNS} FROM ({_q.SCORED})
WHERE batch_id IN ({_VALID_BATCHES})"""

FORECAST_RISK_SUMMARY_SQL = f"""WITH rows AS (
  SELECT prediction_date, risk_level, predicted_count, confidence_upper FROM ({POINT_FORECAST_SQL})
  UNION ALL
  SELECT prediction_date, risk_level, predicted_count, confidence_upper FROM ({BATCH_FORECAST_SQL}))
SELECT strftime(prediction_date, '%Y-%m') AS month, risk_level, count(*) AS n_forecasts,
  sum(predicted_count) AS total_predicted, avg(confidence_upper) AS mean_upper
FROM rows GROUP BY ALL"""

GRID_FORECAST_SQL = f"""SELECT request_id, lat_bin, lon_bin, prediction_date, horizon_days, grid_resolution,
  {_q.round_count('mu')} AS predicted_count, {_q.risk('mu')} AS risk_level, model_version
FROM ({_q.GRID_CELLS})"""

GRID_RISK_COUNTS_SQL = f"""SELECT request_id,
  CAST(count_if(risk_level = 'low') AS INTEGER) AS n_low, CAST(count_if(risk_level = 'medium') AS INTEGER) AS n_medium,
  CAST(count_if(risk_level = 'high') AS INTEGER) AS n_high,
  CAST(count_if(risk_level = 'critical') AS INTEGER) AS n_critical, sum(predicted_count) AS total_predicted
FROM ({GRID_FORECAST_SQL}) GROUP BY request_id"""

TOP_RISK_CELLS_SQL = f"""SELECT request_id, CAST(rank AS INTEGER) AS rank, lat_bin, lon_bin,
  {_q.round_count('mu')} AS predicted_count, {_q.risk('mu')} AS risk_level
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY mu DESC, lat_bin, lon_bin) AS rank
      FROM ({_q.GRID_CELLS}))
WHERE rank <= 5"""

_CENTRE_LAT = f"({_q.dbl(41.64)} + (a.a + 0.5::DOUBLE) * ({_q.dbl(42.02)} - {_q.dbl(41.64)}) / g.grid_resolution)"
_CENTRE_LON = f"({_q.dbl(-87.94)} + (b.b + 0.5::DOUBLE) * ({_q.dbl(-87.52)} - {_q.dbl(-87.94)}) / g.grid_resolution)"

GRID_RESCALED_SQL = f"""WITH c AS (
  SELECT g.request_id, CAST(a.a AS INTEGER) AS lat_bin, CAST(b.b AS INTEGER) AS lon_bin,
    {_q.rate('m', _q.lat_bin(_CENTRE_LAT), _q.lon_bin(_CENTRE_LON), _q.weekday('g.prediction_date'),
             'month(g.prediction_date)')}
      * g.horizon_days * 100::DOUBLE / (g.grid_resolution * g.grid_resolution) AS mu
  FROM ({_q.VALID_GRIDS}) g, ({_q.model()}) m, range(0, g.grid_resolution) AS a(a),
       range(0, g.grid_resolution) AS b(b))
SELECT request_id, lat_bin, lon_bin, {_q.round_count('mu')} AS predicted_count, {_q.risk('mu')} AS risk_level FROM c"""

_AREA_VALID = f"""SELECT * FROM area_requests
WHERE {_q.in_box('center_latitude', 'center_longitude')} AND {_q.finite('radius_km')} AND radius_km >= 0
  AND grid_size >= 1 AND hour BETWEEN 0 AND 23 AND day_of_week BETWEEN 0 AND 6 AND month BETWEEN 1 AND 12"""

_AREA_POINTS = f"""SELECT r.request_id, CAST(i.i AS INTEGER) AS i, CAST(j.j AS INTEGER) AS j,
  r.center_latitude + ((2::DOUBLE * i.i + 1::DOUBLE) / r.grid_size - 1::DOUBLE) * r.radius_km / 111.32::DOUBLE AS latitude,
  r.center_longitude + ((2::DOUBLE * j.j + 1::DOUBLE) / r.grid_size - 1::DOUBLE) * r.radius_km
    / (111.32::DOUBLE * cos(radians(r.center_latitude))) AS longitude,
  r.hour, r.day_of_week, r.month
FROM ({_AREA_VALID}) r, range(0, r.grid_size) AS i(i), range(0, r.grid_size) AS j(j)"""

AREA_FORECAST_SQL = f"""WITH p AS (
  SELECT p.*, {_q.lat_bin()} AS lat_bin, {_q.lon_bin()} AS lon_bin,
    {_q.rate('m', _q.lat_bin(), _q.lon_bin(), 'p.day_of_week', 'p.month', 'p.hour')} AS mu
  FROM ({_AREA_POINTS}) p, ({_q.model()}) m WHERE {_q.in_box()})
SELECT request_id, i, j, latitude, longitude, lat_bin * 10 + lon_bin AS cell_id,
  {_q.round_count('mu')} AS predicted_count, {_q.risk('mu')} AS risk_level FROM p"""

SCORE_STORED_MODEL_SQL = f"""SELECT v.request_id, m.model_id,
  {_q.rate('m', _q.lat_bin(), _q.lon_bin(), _q.weekday('prediction_date'), 'month(prediction_date)')} AS rate,
  m.model_version
FROM ({_q.VALIDATED}) v, ({_q.MODELS}) m WHERE len(v.errors) = 0"""

CALENDAR_FEATURES_SQL = f"""SELECT request_id, {_q.lat_bin()} AS lat_bin, {_q.lon_bin()} AS lon_bin,
  {_q.weekday('prediction_date')} AS day_of_week, CAST(month(prediction_date) AS INTEGER) AS month, 12 AS hour
FROM ({_q.REQUESTS})
WHERE {_q.finite('latitude')} AND {_q.finite('longitude')} AND prediction_date IS NOT NULL"""

_META_OK = "(metadata_json IS NOT NULL AND json_valid(metadata_json) AND json_type(metadata_json) = 'OBJECT')"

MODEL_CATALOG_SQL = f"""SELECT model_id, has_artifact,
  CASE WHEN NOT has_artifact THEN 'baseline_v1'
       WHEN {_META_OK} THEN COALESCE(json_extract_string(metadata_json, '$.version'), 'unknown')
       ELSE 'unknown' END AS model_version,
  CASE WHEN NOT has_artifact THEN 'PoissonRegressor'
       WHEN {_META_OK} THEN json_extract_string(metadata_json, '$.name') END AS model_name,
  CASE WHEN NOT has_artifact THEN 'baseline'
       WHEN {_META_OK} THEN json_extract_string(metadata_json, '$.type') END AS model_type,
  CASE WHEN NOT has_artifact THEN ['lat_bin', 'lon_bin', 'day_of_week', 'month', 'hour']
       WHEN {_META_OK} THEN CAST(json_extract(metadata_json, '$.features') AS VARCHAR[]) END AS features
FROM model_registry"""

MODEL_INFO_SQL = f"""SELECT model_id,
  CASE WHEN NOT has_artifact THEN 'PoissonRegressor'
       WHEN {_META_OK} THEN json_extract_string(metadata_json, '$.name') END AS model_name,
  CASE WHEN NOT has_artifact THEN 'baseline_v1'
       WHEN {_META_OK} THEN COALESCE(json_extract_string(metadata_json, '$.version'), 'unknown')
       ELSE 'unknown' END AS model_version,
  CASE WHEN has_artifact AND {_META_OK}
       THEN try_strptime(json_extract_string(metadata_json, '$.trained_at'), '%Y-%m-%dT%H:%M:%S') END AS trained_at,
  CASE WHEN NOT has_artifact THEN ['lat_bin', 'lon_bin', 'day_of_week', 'month', 'hour']
       WHEN {_META_OK} THEN CAST(json_extract(metadata_json, '$.features') AS VARCHAR[]) END AS features,
  CASE WHEN has_artifact AND {_META_OK} AND json_type(metadata_json, '$.metrics') = 'OBJECT'
       THEN map_from_entries(list_transform(json_keys(metadata_json, '$.metrics'),
              lambda k: struct_pack(k := k, v := json_extract(metadata_json, '$.metrics')->>k)))
       ELSE MAP {{}}::MAP(VARCHAR, VARCHAR) END AS metrics,
  [10, 10] AS grid_shape
FROM model_registry"""

GRID_MATRIX_SQL = f"""WITH c AS ({GRID_FORECAST_SQL}),
r AS (SELECT request_id, prediction_date, horizon_days, grid_resolution, model_version, lat_bin,
        list(predicted_count ORDER BY lon_bin) AS counts, list(risk_level ORDER BY lon_bin) AS risks
      FROM c GROUP BY ALL)
SELECT request_id, list(counts ORDER BY lat_bin) AS grid, list(risks ORDER BY lat_bin) AS risk_grid,
  prediction_date, horizon_days, grid_resolution,
  {{'lat_min': {_q.dbl(41.64)}, 'lat_max': {_q.dbl(42.02)}, 'lon_min': {_q.dbl(-87.94)}, 'lon_max': {_q.dbl(-87.52)}}} AS bounds,
  model_version
FROM r GROUP BY request_id, prediction_date, horizon_days, grid_resolution, model_version"""

PREDICTION_EXPORT_SQL = f"""SELECT batch_id, CAST(count(*) AS INTEGER) AS n_predictions,
  list({{'latitude': latitude, 'longitude': longitude, 'cell_id': cell_id, 'prediction_date': prediction_date,
         'predicted_count': predicted_count, 'confidence_lower': confidence_lower,
         'confidence_upper': confidence_upper, 'risk_level': risk_level}}
       ORDER BY pos ASC NULLS FIRST, request_id) AS predictions,
  model_version, prediction_timestamp
FROM ({BATCH_FORECAST_SQL}) GROUP BY batch_id, model_version, prediction_timestamp"""

HORIZON_DAY_FORECASTS_SQL = f"""WITH reqs AS (SELECT *, row_number() OVER () AS r FROM ({_q.SCORED})),
days AS (SELECT r, request_id, cell_id, horizon, lat_bin, lon_bin,
                prediction_date + CAST(unnest(range(horizon)) AS INTEGER) AS forecast_date FROM reqs),
rates AS (SELECT d.*, {_q.rate('m', 'lat_bin', 'lon_bin', _q.weekday('forecast_date'), 'month(forecast_date)')} AS day_count
          FROM days d, ({_q.model()}) m),
totals AS (SELECT r, sum(day_count) AS days_total, arg_min(day_count, forecast_date) * any_value(horizon) AS service_total
           FROM rates GROUP BY r)
SELECT request_id, forecast_date, cell_id, day_count, days_total, service_total, service_total / days_total AS cost_ratio
FROM rates JOIN totals USING (r)"""
