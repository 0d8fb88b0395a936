"""Queries over the raw payload log: typed requests, refusals, traffic and forecasts."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import forecast as fc
from gridcast.plans.common import DEFAULT_AS_OF, registry
from gridcast.settings import DEFAULT_MODEL_ID, MAX_BATCH
from gridcast.sources import payloads as pl
from gridcast.sources import registry as reg
from gridcast.sources.tables import read_table


def payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payload log of the service's tables, each payload once."""
    return without_redeliveries(read_table(spark, tables_dir, "request_payloads"))


def without_redeliveries(raw: DataFrame) -> DataFrame:
    """A payload log with redeliveries (whole-row copies) removed.

    Rows are hash-partitioned on payload_id into the session's shuffle partitions; that one
    exchange serves the de-duplication and spreads the JSON parsing, the costly part, over
    all tasks (a partition count set explicitly is not merged away by adaptive execution).
    """
    n = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return raw.repartition(n, "payload_id").dropDuplicates()


def request_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.ingest(payloads(spark, tables_dir))


def rejects(p: DataFrame, max_batch: int = MAX_BATCH) -> DataFrame:
    return pl.refused(p, max_batch)


def payload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects(payloads(spark, tables_dir))


def _hour(column: str) -> Column:
    """The start of the hour, without a detour over the session's time zone."""
    day = F.to_date(column)
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.day(day), F.hour(column), F.lit(0), F.lit(0))


def payload_route_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads per hour and route, unreadable bodies, and body bytes."""
    p = payloads(spark, tables_dir)
    return p.groupBy(_hour("received_at").alias("hour_start"), "route").agg(
        F.count(F.lit(1)).alias("n_payloads"),
        F.sum(F.when(pl.unreadable_flag(F.col("body")), 1).otherwise(0)).cast("bigint").alias("n_unreadable"),
        F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).cast("bigint").alias("body_bytes"))


FORECAST_COLUMNS = ["payload_id", "kind", "pos", "lat_bin", "lon_bin", "latitude", "longitude", "cell_id",
                    "prediction_date", "horizon_days", "predicted_count", "confidence_lower",
                    "confidence_upper", "risk_level", "model_version", "prediction_timestamp"]


def payload_forecasts(p: DataFrame, model: reg.ScoringModel, as_of=DEFAULT_AS_OF,
                      max_batch: int = MAX_BATCH) -> DataFrame:
    """Forecasts of every accepted payload: points and batch members with intervals, grids
    cell by cell. Refused payloads give no rows (see ``rejects``)."""
    return accepted_forecasts(pl.accepted(p, max_batch), model, as_of)


@contextmanager
def answers(p: DataFrame, model: reg.ScoringModel, as_of=DEFAULT_AS_OF, max_batch: int = MAX_BATCH):
    """Forecasts of accepted payloads and the refused ones, each body parsed once for both.

    The parsed payloads are kept until the ``with`` block, which writes both tables, is left.
    """
    judged = pl.judged(p, max_batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield (accepted_forecasts(judged.where(F.col("reason").isNull()), model, as_of),
               judged.where(F.col("reason").isNotNull()).select("payload_id", "route", "reason"))
    finally:
        judged.unpersist()


def accepted_forecasts(ok: DataFrame, model: reg.ScoringModel, as_of) -> DataFrame:
    """Forecasts of payloads that were parsed and accepted."""
    items = F.when(F.col("kind") == "point", F.array("single")).otherwise(F.col("members"))
    points = (ok.where(F.col("kind").isin("point", "batch"))
              .select("payload_id", "kind", F.posexplode(items).alias("pos", "f"))
              .select("payload_id", "kind", F.col("pos").cast("int").alias("pos"), "f.latitude", "f.longitude",
                      "f.prediction_date", "f.horizon_days"))
    scored = fc.stamp(fc.score_points(points, model), as_of)
    grids = (ok.where(F.col("kind") == "grid")
             .select(F.col("payload_id").alias("request_id"), "grid.prediction_date", "grid.horizon_days",
                     "grid.grid_resolution"))
    cells = fc.stamp(fc.score_grid(grids, model), as_of)
    null = F.lit(None)
    point_rows = scored.select(*[F.col(c) if c in scored.columns else null.alias(c) for c in FORECAST_COLUMNS])
    grid_rows = cells.select(
        F.col("request_id").alias("payload_id"), F.lit("grid").alias("kind"), null.cast("int").alias("pos"),
        "lat_bin", "lon_bin", null.cast("double").alias("latitude"), null.cast("double").alias("longitude"),
        null.cast("int").alias("cell_id"), "prediction_date", "horizon_days", "predicted_count",
        null.cast("double").alias("confidence_lower"), null.cast("double").alias("confidence_upper"),
        "risk_level", "model_version", "prediction_timestamp")
    return point_rows.unionByName(grid_rows)


def payload_forecast_job(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL_ID,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    model = reg.load_model(registry(spark, tables_dir), model_id)
    return payload_forecasts(payloads(spark, tables_dir), model, as_of)


# ---- reference SQL (DuckDB) of what the queries return ------------------------------

PAYLOAD_ROUTE_STATS_SQL = """SELECT date_trunc('hour', received_at) AS hour_start, route, count(*) AS n_payloads,
  count_if(body IS NULL OR NOT json_valid(body)) AS n_unreadable, CAST(COALESCE(sum(strlen(body)), 0) AS BIGINT) AS body_bytes
FROM (SELECT DISTINCT * FROM request_payloads) GROUP BY ALL"""


def _whole_sql(text: str) -> str:
    d = f"TRY_CAST({text} AS DOUBLE)"
    return (f"CASE WHEN {d} IS NOT NULL AND NOT isnan({d}) AND abs({d}) < 2147483648 AND {d} = floor({d})"
            f" THEN CAST({d} AS INTEGER) END")


def _date_ok_sql(x: str) -> str:
    t = f"json_extract_string({x}, '$.prediction_date')"
    return (f"(json_type({x}, '$.prediction_date') = 'VARCHAR' AND regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
            f" AND TRY_CAST({t} AS DATE) IS NOT NULL)")


def _given_sql(x: str, key: str, default: int) -> str:
    return f"CASE WHEN json_exists({x}, '$.{key}') THEN {_whole_sql(f'json_extract_string({x}, {chr(39)}$.{key}{chr(39)})')} ELSE {default} END"


def _point_ok_sql(x: str) -> str:
    lat = f"TRY_CAST(json_extract_string({x}, '$.latitude') AS DOUBLE)"
    lon = f"TRY_CAST(json_extract_string({x}, '$.longitude') AS DOUBLE)"
    h = _given_sql(x, "horizon_days", 7)
    return (f"COALESCE(json_type({x}) = 'OBJECT' AND NOT isnan({lat}) AND NOT isnan({lon})"
            f" AND {lat} BETWEEN 41.64::DOUBLE AND 42.02::DOUBLE AND {lon} BETWEEN -87.94::DOUBLE AND -87.52::DOUBLE"
            f" AND {_date_ok_sql(x)} AND ({h}) BETWEEN 1 AND 30, false)")


def _grid_ok_sql(x: str) -> str:
    h, n = _given_sql(x, "horizon_days", 7), _given_sql(x, "grid_resolution", 10)
    return f"COALESCE({_date_ok_sql(x)} AND ({h}) BETWEEN 1 AND 30 AND ({n}) BETWEEN 5 AND 50, false)"


PAYLOAD_REJECTS_SQL = f"""WITH p AS (SELECT DISTINCT payload_id, route, body FROM request_payloads),
k AS (SELECT *, CASE WHEN route IN ('/api/v1/predictions/', '/api/v1/predictions') THEN 'point'
                     WHEN route = '/api/v1/predictions/batch' THEN 'batch'
                     WHEN route = '/api/v1/predictions/grid' THEN 'grid' END AS kind,
             COALESCE(json_valid(body), false) AS readable FROM p),
r AS (SELECT payload_id, route, CASE
  WHEN kind IS NULL THEN 'unknown_route'
  WHEN NOT readable THEN 'unreadable'
  WHEN kind = 'batch' AND COALESCE(json_type(body, '$.requests') <> 'ARRAY', true) THEN 'bad_shape'
  WHEN kind <> 'batch' AND json_type(body) <> 'OBJECT' THEN 'bad_shape'
  WHEN kind = 'batch' AND json_array_length(body, '$.requests') NOT BETWEEN 1 AND 100 THEN 'bad_batch_size'
  WHEN kind = 'point' AND NOT {_point_ok_sql('body')} THEN 'invalid_fields'
  WHEN kind = 'grid' AND NOT {_grid_ok_sql('body')} THEN 'invalid_fields'
  WHEN kind = 'batch' AND NOT list_bool_and(list_transform(CAST(json_extract(body, '$.requests') AS JSON[]),
                                                            lambda x: {_point_ok_sql('x')})) THEN 'invalid_fields'
  END AS reason FROM k)
SELECT payload_id, route, reason FROM r WHERE reason IS NOT NULL"""


def _typed_sql(x: str) -> str:
    lat = f"TRY_CAST(json_extract_string({x}, '$.latitude') AS DOUBLE)"
    lon = f"TRY_CAST(json_extract_string({x}, '$.longitude') AS DOUBLE)"
    date_text = f"json_extract_string({x}, '$.prediction_date')"
    date = f"CASE WHEN {_date_ok_sql(x)} THEN CAST({date_text} AS DATE) END"
    h = _given_sql(x, "horizon_days", 7)
    obj = f"COALESCE(json_type({x}) = 'OBJECT', false)"
    errors = (f"list_filter([CASE WHEN NOT {obj} THEN 'not an object' END,"
              f" CASE WHEN {obj} AND {lat} IS NULL THEN 'latitude' END,"
              f" CASE WHEN {obj} AND {lon} IS NULL THEN 'longitude' END,"
              f" CASE WHEN {obj} AND ({date}) IS NULL THEN 'prediction_date' END,"
              f" CASE WHEN {obj} AND ({h}) IS NULL THEN 'horizon_days' END], lambda e: e IS NOT NULL)")
    return (f"{{'latitude': {lat}, 'longitude': {lon}, 'prediction_date': {date}, 'horizon_days': {h},"
            f" 'errors': {errors}}}")


REQUEST_INGEST_SQL = f"""WITH p AS (SELECT DISTINCT payload_id, route, body FROM request_payloads),
k AS (SELECT payload_id, body, CASE WHEN route IN ('/api/v1/predictions/', '/api/v1/predictions') THEN 'point'
                                     WHEN route = '/api/v1/predictions/batch' THEN 'batch' END AS kind,
             COALESCE(json_valid(body), false) AS readable FROM p),
o AS (SELECT *, CASE WHEN readable THEN json_type(body) = 'OBJECT' ELSE false END AS obj
      FROM k WHERE kind IS NOT NULL),
s AS (SELECT *, CASE WHEN obj THEN CASE WHEN json_type(body, '$.requests') = 'ARRAY'
                                        THEN CAST(json_extract(body, '$.requests') AS JSON[]) END END AS reqs
      FROM o),
items AS (SELECT payload_id, CASE WHEN kind = 'point' AND obj THEN [body]
                                  WHEN kind = 'batch' AND obj AND len(reqs) > 0 THEN reqs END AS arr,
                 CASE WHEN NOT readable THEN 'unreadable body' WHEN NOT obj THEN 'body is not a JSON object'
                      WHEN kind = 'batch' AND reqs IS NULL THEN 'requests is not an array'
                      WHEN kind = 'batch' THEN 'empty batch' END AS shape_error
          FROM s),
rows AS (SELECT payload_id, CAST(i - 1 AS INTEGER) AS pos, {_typed_sql('arr[i]')} AS f, shape_error
         FROM items, range(1, len(arr) + 1) AS t(i) WHERE arr IS NOT NULL
         UNION ALL
         SELECT payload_id, NULL, NULL, shape_error FROM items WHERE arr IS NULL)
SELECT payload_id, pos, f.latitude AS latitude, f.longitude AS longitude, f.prediction_date AS prediction_date,
  f.horizon_days AS horizon_days,
  f IS NOT NULL AND len(f.errors) = 0 AS parse_ok,
  CASE WHEN f IS NULL THEN shape_error WHEN len(f.errors) > 0 THEN 'missing or bad: ' || array_to_string(f.errors, ', ') END
    AS parse_error
FROM rows"""
