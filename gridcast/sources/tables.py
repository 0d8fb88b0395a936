"""Declared schemas of the service's tables and readers that apply them.

Reading with a declared schema means no inference pass over the files, a stable result
type whatever the files hold, and column pruning and filter push-down into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


INCIDENTS = _schema(
    ("incident_id", LongType()), ("case_number", StringType()),
    ("occurred_at", TimestampNTZType()), ("updated_at", TimestampNTZType()),
    ("block", StringType()), ("beat", StringType()), ("district", IntegerType()),
    ("crime_type", StringType()), ("description", StringType()), ("location_type", StringType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()),
    ("arrest", BooleanType()), ("domestic", BooleanType()),
    ("crime_count", LongType()), ("source_month", StringType()),
)

FORECAST_REQUESTS = _schema(
    ("request_id", LongType()), ("batch_id", LongType()), ("pos", IntegerType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()),
    ("prediction_date", DateType()), ("horizon_days", IntegerType()),
    ("received_at", TimestampNTZType()),
)

REQUEST_PAYLOADS = _schema(
    ("payload_id", LongType()), ("received_at", TimestampNTZType()), ("route", StringType()),
    ("content_type", StringType()), ("body", StringType()),
)

GRID_REQUESTS = _schema(
    ("request_id", LongType()), ("prediction_date", DateType()), ("horizon_days", IntegerType()),
    ("grid_resolution", IntegerType()), ("received_at", TimestampNTZType()),
)

AREA_REQUESTS = _schema(
    ("request_id", LongType()), ("center_latitude", DoubleType()), ("center_longitude", DoubleType()),
    ("radius_km", DoubleType()), ("grid_size", IntegerType()), ("hour", IntegerType()),
    ("day_of_week", IntegerType()), ("month", IntegerType()), ("received_at", TimestampNTZType()),
)

MODEL_REGISTRY = _schema(
    ("model_id", StringType()), ("has_artifact", BooleanType()), ("metadata_json", StringType()),
    ("intercept", DoubleType()), ("w_lat_bin", DoubleType()), ("w_lon_bin", DoubleType()),
    ("w_day_of_week", DoubleType()), ("w_month", DoubleType()), ("w_hour", DoubleType()),
    ("registered_at", TimestampNTZType()),
)

TRAINING_RUNS = _schema(
    ("run_id", LongType()), ("model_id", StringType()), ("started_at", TimestampNTZType()),
    ("finished_at", TimestampNTZType()), ("status", StringType()),
    ("metrics", ArrayType(_schema(("name", StringType()), ("value", DoubleType()), ("logged_at", TimestampNTZType())))),
)

SCHEMAS = {
    "incidents": INCIDENTS,
    "forecast_requests": FORECAST_REQUESTS,
    "request_payloads": REQUEST_PAYLOADS,
    "grid_requests": GRID_REQUESTS,
    "area_requests": AREA_REQUESTS,
    "model_registry": MODEL_REGISTRY,
    "training_runs": TRAINING_RUNS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the service's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_path(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a table of a known kind from any path, file or folder, in Parquet, JSON or CSV."""
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    return reader.format(fmt).load(path)
