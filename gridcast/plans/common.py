"""Shared defaults and readers of the query functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators.history import current_history
from gridcast.operators.requests import dedupe_requests
from gridcast.sources.tables import read_table

# Forecast timestamps are the as-of time of a run, fixed so reruns give identical output.
DEFAULT_AS_OF = "2025-07-01 00:00:00"


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current incident table built from the delivered monthly rows."""
    return current_history(read_table(spark, tables_dir, "incidents"))


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast requests with client retries removed."""
    return dedupe_requests(read_table(spark, tables_dir, "forecast_requests"))


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_registry")
