"""Descriptive reports over incident history and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.plans import sql_text as _q
from gridcast.functions.calendar import day_of_week, month_text
from gridcast.functions.grid import in_box, is_finite, with_cells
from gridcast.operators import history as hist
from gridcast.operators.requests import validate_points
from gridcast.plans.common import requests
from gridcast.session import keep
from gridcast.settings import LAT_MAX, LAT_MIN, LON_MAX, LON_MIN, MODEL_GRID
from gridcast.sources.tables import read_table


def _current(spark, tables_dir, columns):
    return hist.current_history(read_table(spark, tables_dir, "incidents"), columns=columns)


def cell_count_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, variance, maximum and dispersion of each cell's daily counts (Poisson check)."""
    from gridcast.plans.history import training_counts
    tc = training_counts(spark, tables_dir)
    agg = tc.groupBy("cell_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("crime_count").alias("total"),
        F.var_pop(F.col("crime_count").cast("double")).alias("var_count"),
        F.max("crime_count").alias("max_count"))
    mean = F.col("total") / F.col("n_days")
    return agg.select("cell_id", "n_days", "total", mean.alias("mean_count"), "var_count", "max_count",
                      F.when(mean != 0, F.col("var_count") / mean).alias("dispersion"))


def hour_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per weekday and hour of occurrence, all 168 slots."""
    cur = _current(spark, tables_dir, ["occurred_at"])
    counts = cur.groupBy(day_of_week(F.to_date("occurred_at")).alias("day_of_week"),
                         F.hour("occurred_at").cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    slots = (cur.sparkSession.range(7).select(F.col("id").cast("int").alias("day_of_week"))
             .select("day_of_week", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    counts = keep(counts)
    total = counts.agg(F.sum("n")).first()[0] or 0
    full = slots.join(counts, ["day_of_week", "hour"], "left").fillna(0, ["n"])
    share = F.col("n") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return full.select("day_of_week", "hour", F.col("n").cast("bigint").alias("n_incidents"), share.alias("share"))


def monthly_type_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = _current(spark, tables_dir, ["occurred_at", "crime_type", "crime_count"])
    return (cur.groupBy(month_text("occurred_at").alias("month"), "crime_type")
               .agg(F.count(F.lit(1)).alias("n_incidents"),
                    F.coalesce(F.sum("crime_count"), F.lit(0)).cast("bigint").alias("offences")))


def beat_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per beat and month, incidents with and without a usable location: where the grid model
    can't see what happened."""
    cur = _current(spark, tables_dir, ["occurred_at", "beat", "latitude", "longitude", "crime_count"])
    counts = cur.groupBy("beat", month_text("occurred_at").alias("month")).agg(
        F.count_if("location_ok").alias("n_usable"), F.count_if(~F.col("location_ok")).alias("n_unusable"))
    return counts.withColumn("usable_share", F.col("n_usable") / (F.col("n_usable") + F.col("n_unusable")))


def district_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = _current(spark, tables_dir, ["district", "crime_type"])
    counts = (cur.where(F.col("district").isNotNull() & F.col("crime_type").isNotNull())
                 .groupBy("district", "crime_type").agg(F.count(F.lit(1)).alias("n_incidents")))
    share = F.col("n_incidents") / F.sum("n_incidents").over(Window.partitionBy("district"))
    return counts.select("district", "crime_type", "n_incidents", share.alias("share"))


def top_cells_by_year(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k cells with most offences each year; every cell competes, empty ones with 0."""
    cur = _current(spark, tables_dir, ["occurred_at", "latitude", "longitude", "crime_count"])
    located = with_cells(cur.where(in_box("latitude", "longitude")))
    sums = keep(located.groupBy(F.year("occurred_at").alias("year"), "cell_id").agg(
        F.coalesce(F.sum("crime_count"), F.lit(0)).alias("offences")))
    years = sums.select("year").distinct()
    frame = years.select("year", F.explode(F.sequence(F.lit(0), F.lit(MODEL_GRID.rows * MODEL_GRID.cols - 1)))
                         .alias("cell_id"))
    full = frame.join(sums, ["year", "cell_id"], "left").fillna(0, ["offences"])
    w = Window.partitionBy("year").orderBy(F.col("offences").desc(), "cell_id")  # 100 rows per year
    return (full.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                .select(F.col("year").cast("int"), F.col("rank").cast("int"), F.col("cell_id").cast("int"),
                        F.col("offences").cast("bigint")))


def daily_citywide_counts(spark: SparkSession, tables_dir: str, window_days: int = 7) -> DataFrame:
    """Daily incidents and offences over the whole span, with a trailing mean.

    The trailing mean is computed without a global window: each day's count is sent to the
    days it contributes to, and a grouped sum gives every day's window at once.
    """
    cur = _current(spark, tables_dir, ["occurred_at", "crime_count"])
    daily = keep(cur.groupBy(F.to_date("occurred_at").alias("incident_date")).agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.coalesce(F.sum("crime_count"), F.lit(0)).alias("offences")))
    span = daily.agg(F.min("incident_date").alias("d0"), F.max("incident_date").alias("d1"))
    days = span.where(F.col("d0").isNotNull()).select("d1", F.explode(F.sequence("d0", "d1")).alias("incident_date"))
    dense = (days.join(daily, "incident_date", "left")
                 .select("incident_date", "d1", F.coalesce("n_incidents", F.lit(0)).alias("n_incidents"),
                         F.coalesce("offences", F.lit(0)).alias("offences")))
    spread = dense.select(
        F.explode(F.sequence(F.col("incident_date"), F.date_add("incident_date", window_days - 1))).alias("target"),
        "d1", "n_incidents")
    trailing = (spread.where(F.col("target") <= F.col("d1"))
                      .groupBy(F.col("target").alias("incident_date"))
                      .agg((F.sum("n_incidents") / F.count(F.lit(1))).alias("mean_7d")))
    return dense.join(trailing, "incident_date").select(
        "incident_date", F.col("n_incidents").cast("bigint"), F.col("offences").cast("bigint"), "mean_7d")


def coordinate_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered monthly file: rows, repeats, incidents, and coordinate problems."""
    raw = read_table(spark, tables_dir, "incidents")
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    finite = is_finite("latitude") & is_finite("longitude")
    inside = in_box("latitude", "longitude")
    on_edge = inside & ((F.col("latitude") == LAT_MIN) | (F.col("latitude") == LAT_MAX)
                        | (F.col("longitude") == LON_MIN) | (F.col("longitude") == LON_MAX))

    def weighted(cond):
        return F.sum(F.when(cond, F.col("copies")).otherwise(0)).cast("bigint")

    return distinct.groupBy("source_month").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
        F.countDistinct("incident_id").alias("n_incidents"),
        weighted(~finite).alias("n_missing"),
        weighted(finite & ~inside).alias("n_outside"),
        weighted(on_edge).alias("n_edge"))


def _delay_micros():
    return F.expr("timestampdiff(MICROSECOND, occurred_at, updated_at)")


def report_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late first deliveries arrive, per month of occurrence."""
    first = hist.first_versions(read_table(spark, tables_dir, "incidents"), ["occurred_at", "updated_at"])
    d = first.select(month_text("occurred_at").alias("month"), _delay_micros().alias("us"))
    day = 86_400_000_000
    return d.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.sum(F.when(F.col("us") > 7 * day, 1).otherwise(0)).cast("bigint").alias("n_late_7d"),
        F.sum(F.when(F.col("us") > 60 * day, 1).otherwise(0)).cast("bigint").alias("n_late_60d"),
        (F.max("us") / F.lit(3_600_000_000.0)).alias("max_delay_hours"))


def request_cell_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests per cell and month of arrival, batch members included."""
    valid = with_cells(validate_points(requests(spark, tables_dir)).where("is_valid"))
    return valid.groupBy(month_text("received_at").alias("month"), "cell_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count("batch_id").alias("n_batched"),
        F.sum("horizon_days").cast("bigint").alias("total_horizon_days"))


# ---- reference SQL (DuckDB) of what the queries return ------------------------------

CELL_COUNT_PROFILE_SQL = f"""SELECT cell_id, count(*) AS n_days, sum(crime_count) AS total,
  sum(crime_count) / count(*) AS mean_count, var_pop(crime_count) AS var_count, max(crime_count) AS max_count,
  CASE WHEN sum(crime_count) <> 0 THEN var_pop(crime_count) / (sum(crime_count) / count(*)) END AS dispersion
FROM ({_q.TRAINING}) GROUP BY cell_id"""

HOUR_WEEKDAY_PROFILE_SQL = f"""WITH c AS (
  SELECT {_q.weekday('CAST(occurred_at AS DATE)')} AS day_of_week, CAST(hour(occurred_at) AS INTEGER) AS hour,
         count(*) AS n FROM ({_q.latest(['occurred_at'])}) GROUP BY ALL),
slots AS (SELECT CAST(d.d AS INTEGER) AS day_of_week, CAST(h.h AS INTEGER) AS hour
          FROM range(0, 7) AS d(d) CROSS JOIN range(0, 24) AS h(h))
SELECT s.day_of_week, s.hour, CAST(COALESCE(c.n, 0) AS BIGINT) AS n_incidents,
  COALESCE(c.n, 0) / (SELECT count(DISTINCT incident_id) FROM incidents) AS share
FROM slots s LEFT JOIN c USING (day_of_week, hour)"""

MONTHLY_TYPE_TREND_SQL = f"""SELECT strftime(occurred_at, '%Y-%m') AS month, crime_type, count(*) AS n_incidents,
  CAST(COALESCE(sum(crime_count), 0) AS BIGINT) AS offences
FROM ({_q.current(['occurred_at', 'crime_type', 'crime_count'])}) GROUP BY ALL"""

DISTRICT_TYPE_MIX_SQL = f"""SELECT district, crime_type, count(*) AS n_incidents,
  count(*) / sum(count(*)) OVER (PARTITION BY district) AS share
FROM ({_q.current(['district', 'crime_type'])}) WHERE district IS NOT NULL AND crime_type IS NOT NULL GROUP BY district, crime_type"""

TOP_CELLS_BY_YEAR_SQL = f"""WITH loc AS ({_q.LOCATED}),
s AS (SELECT CAST(year(occurred_at) AS INTEGER) AS year, cell_id, COALESCE(sum(crime_count), 0) AS offences
      FROM loc GROUP BY ALL),
frame AS (SELECT y.year, CAST(c.c AS INTEGER) AS cell_id FROM (SELECT DISTINCT year FROM s) y CROSS JOIN range(0, 100) AS c(c))
SELECT year, CAST(rank AS INTEGER) AS rank, cell_id, CAST(offences AS BIGINT) AS offences FROM (
  SELECT f.year, f.cell_id, COALESCE(s.offences, 0) AS offences,
         row_number() OVER (PARTITION BY f.year ORDER BY COALESCE(s.offences, 0) DESC, f.cell_id) AS rank
  FROM frame f LEFT JOIN s USING (year, cell_id))
WHERE rank <= 10"""

DAILY_CITYWIDE_COUNTS_SQL = f"""WITH d AS (
  SELECT CAST(occurred_at AS DATE) AS incident_date, count(*) AS n, COALESCE(sum(crime_count), 0) AS o
  FROM ({_q.latest(['occurred_at', 'crime_count'])}) GROUP BY ALL),
span AS (SELECT min(incident_date) AS d0, max(incident_date) AS d1 FROM d),
dense AS (SELECT CAST(g.g AS DATE) AS incident_date FROM span, generate_series(span.d0, span.d1, INTERVAL 1 DAY) AS g(g))
SELECT dense.incident_date, CAST(COALESCE(d.n, 0) AS BIGINT) AS n_incidents, CAST(COALESCE(d.o, 0) AS BIGINT) AS offences,
  avg(COALESCE(d.n, 0)) OVER (ORDER BY dense.incident_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7d
FROM dense LEFT JOIN d USING (incident_date)"""

COORDINATE_QUALITY_REPORT_SQL = f"""SELECT source_month, count(*) AS n_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM incidents i2 WHERE i2.source_month = i.source_month)) AS n_repeats,
  count(DISTINCT incident_id) AS n_incidents,
  count_if(NOT ({_q.finite('latitude')} AND {_q.finite('longitude')})) AS n_missing,
  count_if({_q.finite('latitude')} AND {_q.finite('longitude')} AND NOT {_q.in_box()}) AS n_outside,
  count_if({_q.in_box()} AND (latitude = {_q.dbl(41.64)} OR latitude = {_q.dbl(42.02)}
                              OR longitude = {_q.dbl(-87.94)} OR longitude = {_q.dbl(-87.52)})) AS n_edge
FROM incidents i GROUP BY source_month"""

REPORT_DELAY_PROFILE_SQL = f"""WITH f AS (SELECT strftime(occurred_at, '%Y-%m') AS month,
  epoch_us(updated_at) - epoch_us(occurred_at) AS us FROM ({_q.first(['occurred_at', 'updated_at'])}))
SELECT month, count(*) AS n_incidents, count_if(us > 7 * 86400000000) AS n_late_7d,
  count_if(us > 60 * 86400000000) AS n_late_60d, max(us) / 3600000000::DOUBLE AS max_delay_hours
FROM f GROUP BY month"""

REQUEST_CELL_DEMAND_SQL = f"""SELECT strftime(received_at, '%Y-%m') AS month, {_q.lat_bin()} * 10 + {_q.lon_bin()} AS cell_id,
  count(*) AS n_requests, count(batch_id) AS n_batched, CAST(sum(horizon) AS BIGINT) AS total_horizon_days
FROM ({_q.VALIDATED}) WHERE len(errors) = 0 GROUP BY ALL"""

BEAT_COVERAGE_REPORT_SQL = f"""SELECT beat, strftime(occurred_at, '%Y-%m') AS month,
  count(*) FILTER (WHERE location_ok) AS n_usable, count(*) FILTER (WHERE NOT location_ok) AS n_unusable,
  count(*) FILTER (WHERE location_ok) / count(*) AS usable_share
FROM ({_q.current(["occurred_at", "beat", "latitude", "longitude", "crime_count"])}) GROUP BY ALL"""
