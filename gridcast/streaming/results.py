"""Read the outputs of the streaming jobs back as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.functions.grid import in_box
from gridcast.functions.text import normalise_label
from gridcast.sources.tables import FORECAST_REQUESTS, INCIDENTS
from gridcast.streaming.io import latest_per_key, read_file_sink, read_log
from gridcast.streaming.jobs import CONTRIB_SCHEMA, LATE_SCHEMA, UPSERT_COLUMNS


def _schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def forecasts_from_log(spark: SparkSession, root: str) -> DataFrame:
    schema = _schema("request_id long, latitude double, longitude double, cell_id int, prediction_date date, "
                     "predicted_count double, confidence_lower double, confidence_upper double, "
                     "risk_level string, model_version string, prediction_timestamp timestamp_ntz")
    return read_log(spark, root, schema).drop("micro_batch")


def rejects_from_log(spark: SparkSession, root: str) -> DataFrame:
    schema = _schema("request_id long, latitude double, longitude double, prediction_date date, "
                     "horizon_days int, reasons array<string>")
    return read_log(spark, root, schema).drop("micro_batch")


def payload_forecasts_from_log(spark: SparkSession, root: str) -> DataFrame:
    schema = _schema("payload_id long, kind string, pos int, lat_bin int, lon_bin int, latitude double, "
                     "longitude double, cell_id int, prediction_date date, horizon_days int, predicted_count double, "
                     "confidence_lower double, confidence_upper double, risk_level string, model_version string, "
                     "prediction_timestamp timestamp_ntz")
    return read_log(spark, root, schema).drop("micro_batch")


def payload_rejects_from_log(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, root, _schema("payload_id long, route string, reason string")).drop("micro_batch")


def deduped_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_file_sink(spark, path, FORECAST_REQUESTS)


def alerts(spark: SparkSession, path: str) -> DataFrame:
    return read_file_sink(spark, path, _schema(
        "request_id long, cell_id int, prediction_date date, predicted_count double, "
        "confidence_upper double, model_version string"))


def payload_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return read_file_sink(spark, path, _schema("payload_id long, route string, reason string"))


def history_from_log(spark: SparkSession, root: str) -> DataFrame:
    """The current incident table from the upsert log: latest logged version per incident."""
    fields = {f.name: f for f in INCIDENTS.fields}
    schema = StructType([fields[c] for c in ["incident_id", "updated_at", "source_month", *UPSERT_COLUMNS]])
    cur = latest_per_key(read_log(spark, root, schema), ["incident_id"])
    return cur.select(
        "incident_id", "updated_at", normalise_label("crime_type").alias("crime_type"),
        normalise_label("location_type").alias("location_type"), "latitude", "longitude", "arrest",
        "crime_count", in_box("latitude", "longitude").alias("location_ok"))


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, f"{root.rstrip('/')}/changes", _schema(CONTRIB_SCHEMA))


def cell_counts(spark: SparkSession, root: str) -> DataFrame:
    """The table of current offences per (cell_id, incident_date) for cell-days holding incidents."""
    schema = _schema("cell_id int, incident_date date, crime_count long")
    return read_file_sink(spark, f"{root.rstrip('/')}/counts", schema).select(schema.names)


def raster_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Current non-zero raster cells."""
    c = _changes(spark, root)
    agg = c.groupBy(F.col("raster_lat").alias("lat_bin"), F.col("raster_lon").alias("lon_bin")).agg(
        F.sum("offences").cast("bigint").alias("crime_count"))
    return agg.where(F.col("crime_count") > 0)


def late_incidents_from_log(spark: SparkSession, root: str, threshold_days: float = 30.0) -> DataFrame:
    """Incidents whose first delivery came more than ``threshold_days`` after they occurred."""
    cur = latest_per_key(read_log(spark, root, _schema(LATE_SCHEMA)), ["incident_id"])
    delay = F.expr("timestampdiff(MICROSECOND, occurred_at, updated_at)") / F.lit(86_400_000_000.0)
    return (cur.where(delay > F.lit(threshold_days))
               .select("incident_id", "occurred_at", "updated_at", delay.alias("delay_days"), "source_month"))


def _windows(spark: SparkSession, root: str) -> DataFrame:
    rows = read_log(spark, root, _schema("cell_id int, incident_date date, n_incidents long, crime_count long"))
    return rows.select(F.col("incident_date").cast("timestamp_ntz").alias("window_start"),
                       F.date_add("incident_date", 1).cast("timestamp_ntz").alias("window_end"),
                       "cell_id", "n_incidents", "crime_count")


def windowed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per cell of each closed day, as they stood when it closed."""
    return _windows(spark, f"{root.rstrip('/')}/days")


def late_window_changes(spark: SparkSession, root: str) -> DataFrame:
    """What deliveries and corrections changed in days that had closed, to be added to their counts."""
    return _windows(spark, f"{root.rstrip('/')}/late")
