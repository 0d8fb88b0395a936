"""Reading incident history for a range of dates from monthly delivery files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.sources.tables import INCIDENTS


def scan_incidents(spark: SparkSession, path: str, start: str | dt.date, end: str | dt.date,
                   fmt: str = "parquet", by: str = "occurred_at",
                   months: list[str] | None = None) -> DataFrame:
    """Incident rows with ``by`` (a timestamp column) in [start, end], read with the declared
    schema from Parquet or CSV files under ``path``.

    The date bounds are plain comparisons on a column of the files, so Parquet pushes them
    into the scan and skips row groups outside the range. ``months`` names the delivery months
    to read (``yyyy-MM``), for callers that want no others; files laid out in ``source_month``
    folders are then skipped whole.
    """
    reader = spark.read.schema(INCIDENTS)
    df = reader.option("header", "true").csv(path) if fmt == "csv" else reader.format(fmt).load(path)
    lo = F.lit(str(start)).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(str(end)).cast("date"), 1).cast("timestamp_ntz")
    df = df if months is None else df.where(F.col("source_month").isin(*months))
    return df.where((F.col(by) >= lo) & (F.col(by) < hi))
