"""Incident history: current versions, quality checks, grid counts and rasters.

Monthly files deliver incidents more than once: exact repeats, and corrected versions with
a later ``updated_at``. Everything downstream works on the *current* table, one row per
incident_id holding its latest version, which is computed with one hash-partitioned
aggregation (partial aggregation before the shuffle, no sort of the whole table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.calendar import day_of_week, month, month_text, noon
from gridcast.functions.grid import in_box, is_finite, with_cells
from gridcast.functions.text import normalise_label
from gridcast.session import keep
from gridcast.settings import MODEL_GRID, RASTER_GRID, GridSpec
from gridcast.sources.tables import INCIDENTS

INCIDENT_COLUMNS = [f.name for f in INCIDENTS.fields]
HISTORY_COLUMNS = INCIDENT_COLUMNS + ["location_ok"]


# Order of versions: updated_at, then source_month, then the rest of the row with location
# and offence count first and the free-text description last. A query that reads only some
# columns orders ties by those columns alone, so its scan reads nothing else; queries that
# read a prefix of this order (grid placement, training counts, rasters, the streaming
# counts and the streaming history) pick exactly the version the full current table holds.
# Labels are compared cleaned, their raw text last of all, so that case and white space never
# decide between versions. The same order is used in the streaming state and in the reference SQL.
VERSION_ORDER = ["updated_at", "source_month", "latitude", "longitude", "crime_count", "occurred_at",
                 "crime_type", "location_type", "arrest", "district", "block", "beat", "case_number",
                 "domestic", "incident_id", "description"]
LABELS = ["crime_type", "location_type"]


def version_order(columns=None) -> list[str]:
    """The version order restricted to ``columns`` (all columns when None)."""
    if columns is None:
        return list(VERSION_ORDER)
    needed = set(columns)
    return VERSION_ORDER[:2] + [c for c in VERSION_ORDER[2:] if c in needed]


def version_key(columns=None):
    """Struct whose ordering is the version order of incident rows."""
    order = version_order(columns)
    return F.struct(*[normalise_label(c).alias(f"clean_{c}") if c in LABELS else c for c in order],
                    *[c for c in LABELS if c in order])


def _pick(raw: DataFrame, columns, agg) -> DataFrame:
    """One row per incident_id chosen by the version order (partial aggregation, then one
    shuffle on incident_id), carrying only the requested columns."""
    cols = [c for c in (columns or INCIDENT_COLUMNS) if c != "incident_id"]
    picked = raw.groupBy("incident_id").agg(agg(version_key(columns)).alias("v"))
    return picked.select("incident_id", *[F.col(f"v.{c}").alias(c) for c in cols])


def latest_versions(raw: DataFrame, columns=None) -> DataFrame:
    """One row per incident_id: the version with the greatest updated_at, then source_month,
    then the rest of the row (see ``VERSION_ORDER``)."""
    return _pick(raw, columns, F.max)


def first_versions(raw: DataFrame, columns=None) -> DataFrame:
    """One row per incident_id: its first delivery, the least updated_at, then source_month."""
    return _pick(raw, columns, F.min)


def current_history(raw: DataFrame, grid: GridSpec = MODEL_GRID, columns=None) -> DataFrame:
    """The current incident table: latest versions, labels cleaned, and ``location_ok``.

    ``columns`` limits the table to the columns a query needs.
    """
    cols = list(columns or INCIDENT_COLUMNS)
    if "incident_id" not in cols:
        cols = ["incident_id"] + cols
    cur = latest_versions(raw, cols)
    return cur.select(
        *[normalise_label(c).alias(c) if c in ("crime_type", "location_type") else F.col(c)
          for c in cols],
        *([in_box("latitude", "longitude", grid).alias("location_ok")]
          if {"latitude", "longitude"} <= set(cols) else []),
    )


def grid_cells(history: DataFrame, grid: GridSpec = MODEL_GRID) -> DataFrame:
    """Every current incident on the grid; finite points outside the box go to edge cells."""
    return (with_cells(history, grid=grid)
            .select("incident_id", "lat_bin", "lon_bin", "cell_id",
                    in_box("latitude", "longitude", grid).alias("in_box")))


def located(history: DataFrame, grid: GridSpec = MODEL_GRID) -> DataFrame:
    """Current incidents with a usable location, binned, with the date of occurrence."""
    kept = history.filter(in_box("latitude", "longitude", grid))
    return with_cells(kept, grid=grid).withColumn("incident_date", F.to_date("occurred_at"))


def _dense_cells(grid: GridSpec):
    """Column expression that explodes to every cell id of the grid."""
    return F.explode(F.sequence(F.lit(0), F.lit(grid.rows * grid.cols - 1)))


def cell_day_counts(history: DataFrame, grid: GridSpec = MODEL_GRID) -> DataFrame:
    """Offences per (cell_id, incident_date) for cell-days with at least one incident."""
    return (located(history, grid)
            .groupBy("cell_id", "incident_date")
            .agg(F.coalesce(F.sum("crime_count"), F.lit(0)).cast("bigint").alias("crime_count")))


def training_counts(history: DataFrame, grid: GridSpec = MODEL_GRID) -> DataFrame:
    """Daily offences per cell over the whole history span, zero cell-days included.

    Incidents are aggregated to cell-days first and that small table (at most cells x days
    rows) is kept, so the span and the counts come from one pass over the history. The dense
    frame of cells x days is a distributed range built from the span alone (it grows with
    days, not with incidents) and left-joined to the counts.
    """
    daily = keep(cell_day_counts(history, grid))
    span = daily.agg(F.min("incident_date").alias("d0"), F.max("incident_date").alias("d1")).first()
    spark = history.sparkSession
    if span["d0"] is None:
        return spark.createDataFrame([], TRAINING_SCHEMA)
    n_cells = grid.rows * grid.cols
    n_days = (span["d1"] - span["d0"]).days + 1
    slices = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), n_days))
    frame = spark.range(0, n_days * n_cells, numPartitions=slices).select(
        F.date_add(F.lit(span["d0"]), (F.col("id") / F.lit(n_cells)).cast("int")).alias("incident_date"),
        (F.col("id") % F.lit(n_cells)).cast("int").alias("cell_id"))
    full = frame.join(daily, ["cell_id", "incident_date"], "left")
    return full.select(
        F.col("cell_id").cast("int").alias("cell_id"), "incident_date",
        F.floor(F.col("cell_id") / F.lit(grid.cols)).cast("int").alias("lat_bin"),
        (F.col("cell_id") % F.lit(grid.cols)).cast("int").alias("lon_bin"),
        day_of_week("incident_date").alias("day_of_week"),
        month("incident_date").alias("month"),
        noon().alias("hour"),
        F.coalesce(F.col("crime_count"), F.lit(0)).cast("bigint").alias("crime_count"),
    )


TRAINING_SCHEMA = ("cell_id int, incident_date date, lat_bin int, lon_bin int, day_of_week int, month int, "
                   "hour int, crime_count bigint")


def raster(history: DataFrame, grid: GridSpec = RASTER_GRID) -> DataFrame:
    """Dense raster of offences over the box; cells without incidents are 0."""
    sums = (located(history, grid).groupBy("lat_bin", "lon_bin")
            .agg(F.sum("crime_count").alias("crime_count")))
    cells = (history.sparkSession.range(grid.rows).select(F.col("id").cast("int").alias("lat_bin"))
             .select("lat_bin", F.explode(F.sequence(F.lit(0), F.lit(grid.cols - 1))).alias("lon_bin")))
    return (cells.join(sums, ["lat_bin", "lon_bin"], "left")
                 .select("lat_bin", "lon_bin",
                         F.coalesce("crime_count", F.lit(0)).cast("bigint").alias("crime_count")))


def raster_by_month(history: DataFrame, grid: GridSpec = RASTER_GRID) -> DataFrame:
    """One dense raster per month of occurrence that has usable incidents."""
    sums = keep(located(history, grid).withColumn("month", month_text("occurred_at"))
                .groupBy("month", "lat_bin", "lon_bin")
                .agg(F.sum("crime_count").alias("crime_count")))
    months = sums.select("month").distinct()
    frame = (months.select("month", F.explode(F.sequence(F.lit(0), F.lit(grid.rows - 1))).alias("lat_bin"))
                   .select("month", "lat_bin", F.explode(F.sequence(F.lit(0), F.lit(grid.cols - 1))).alias("lon_bin")))
    return (frame.join(sums, ["month", "lat_bin", "lon_bin"], "left")
                 .select("month", F.col("lat_bin").cast("int"), F.col("lon_bin").cast("int"),
                         F.coalesce("crime_count", F.lit(0)).cast("bigint").alias("crime_count")))


def raster_month_change(monthly: DataFrame) -> DataFrame:
    """Cell-by-cell change from the previous calendar month's raster, where both exist."""
    prev = monthly.select(
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM").alias("month"),
        "lat_bin", "lon_bin", F.col("crime_count").alias("previous"))
    return (monthly.join(prev, ["month", "lat_bin", "lon_bin"])
                   .select("month", "lat_bin", "lon_bin", F.col("crime_count").alias("current"), "previous",
                           (F.col("crime_count") - F.col("previous")).alias("change")))


def quarantine(history: DataFrame, grid: GridSpec = MODEL_GRID) -> DataFrame:
    """Current incidents that cannot enter the forecast history, with every reason."""
    finite = is_finite("latitude") & is_finite("longitude")
    reasons = F.array_compact(F.array(
        F.when(~finite, F.lit("no_coordinates")),
        F.when(finite & ~in_box("latitude", "longitude", grid), F.lit("outside_box")),
        F.when(F.col("crime_type").isNull(), F.lit("no_crime_type")),
    ))
    return (history.select("incident_id", "source_month", reasons.alias("reasons"))
                   .where(F.size("reasons") > 0))


def _same(a, b):
    """Null-safe equality that also treats two NaNs as equal."""
    return a.eqNullSafe(b)


def revisions(raw: DataFrame) -> DataFrame:
    """Incidents delivered in two or more distinct versions, and what changed.

    Compares the earliest and the latest version (by updated_at, then source_month).
    """
    versions = raw.dropDuplicates()
    agg = versions.groupBy("incident_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        F.min(version_key()).alias("first"), F.max(version_key()).alias("last"))
    compared = [c for c in INCIDENT_COLUMNS if c not in ("incident_id", "updated_at", "source_month")]
    changed = F.array_compact(F.array(*[
        F.when(~_same(F.col(f"first.{c}"), F.col(f"last.{c}")), F.lit(c)) for c in compared]))
    return (agg.where(F.col("n_versions") >= 2)
               .select("incident_id", "n_versions",
                       F.col("first.updated_at").alias("first_updated_at"),
                       F.col("last.updated_at").alias("last_updated_at"),
                       changed.alias("changed_columns")))
