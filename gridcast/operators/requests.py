"""Forecast requests: retries removed, validation verdicts, batch verdicts, grid checks.

Invalid input never fails a job: every request gets a verdict and the list of fields that
failed, so rejected rows can be written aside with their reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.grid import in_box, is_finite
from gridcast.settings import (DEFAULT_HORIZON, DEFAULT_RESOLUTION, HORIZON_MAX, HORIZON_MIN,
                               LAT_MAX, LAT_MIN, LON_MAX, LON_MIN, MAX_BATCH, RESOLUTION_MAX,
                               RESOLUTION_MIN)
from gridcast.sources.tables import FORECAST_REQUESTS

REQUEST_COLUMNS = [f.name for f in FORECAST_REQUESTS.fields]


def dedupe_requests(raw: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per request_id. A client retry repeats the whole row, so grouping on every
    column keeps exactly one copy (and counts them) with a map-side combine before the shuffle."""
    if with_copies:
        return raw.groupBy(*REQUEST_COLUMNS).agg(F.count(F.lit(1)).cast("int").alias("n_copies"))
    return raw.dropDuplicates(REQUEST_COLUMNS)


def _range_ok(c, lo, hi):
    return F.coalesce(c.between(F.lit(lo), F.lit(hi)), F.lit(False))


def point_checks(lat="latitude", lon="longitude", date="prediction_date", horizon="horizon_days",
                 horizon_min: int = HORIZON_MIN, horizon_max: int = HORIZON_MAX):
    """(errors, effective horizon) column expressions of a point request.

    errors names the failing fields among latitude, longitude, prediction_date and
    horizon_days, in that order. A NULL horizon means absent and takes the default.
    """
    lat_c, lon_c, h = F.col(lat), F.col(lon), F.col(horizon)
    lat_ok = is_finite(lat_c) & _range_ok(lat_c, LAT_MIN, LAT_MAX)
    lon_ok = is_finite(lon_c) & _range_ok(lon_c, LON_MIN, LON_MAX)
    h_ok = h.isNull() | _range_ok(h, horizon_min, horizon_max)
    errors = F.array_compact(F.array(
        F.when(~lat_ok, F.lit("latitude")),
        F.when(~lon_ok, F.lit("longitude")),
        F.when(F.col(date).isNull(), F.lit("prediction_date")),
        F.when(~h_ok, F.lit("horizon_days")),
    ))
    return errors, F.coalesce(h, F.lit(DEFAULT_HORIZON)).cast("int")


def validate_points(requests: DataFrame) -> DataFrame:
    """Add ``errors``, ``is_valid`` and the effective ``horizon_days`` to each request row."""
    errors, horizon = point_checks()
    return (requests.withColumn("errors", errors)
                    .withColumn("is_valid", F.size("errors") == 0)
                    .withColumn("horizon_days", horizon))


def single_requests(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("batch_id").isNull())


def batch_verdicts(validated_members: DataFrame, max_batch: int = MAX_BATCH) -> DataFrame:
    """Per batch: member count, invalid members, and whether the batch can be scored.

    Members are distinct request_ids; a shared pos or place does not merge them. The count is
    a partial aggregation, so a batch of any size costs one small row per task.
    """
    agg = validated_members.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum(F.when(F.col("is_valid"), 0).otherwise(1)).cast("bigint").alias("n_invalid"))
    ok = (F.col("n_requests") >= 1) & (F.col("n_requests") <= F.lit(max_batch)) & (F.col("n_invalid") == 0)
    return agg.select("batch_id", "n_requests", "n_invalid", ok.alias("is_valid"))


def batch_members(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("batch_id").isNotNull())


def valid_batch_members(validated: DataFrame, max_batch: int = MAX_BATCH) -> DataFrame:
    """Members of batches that are scored whole: 1..max_batch members, all valid."""
    members = batch_members(validated)
    good = batch_verdicts(members, max_batch).where("is_valid").select("batch_id")
    return members.join(good, "batch_id", "left_semi")


def batch_rejects(validated: DataFrame, max_batch: int = MAX_BATCH) -> DataFrame:
    """Batches that are refused, with member count and reasons."""
    v = batch_verdicts(batch_members(validated), max_batch).where(~F.col("is_valid"))
    reasons = F.array_compact(F.array(
        F.when(F.col("n_requests") > F.lit(max_batch), F.lit("too_many_members")),
        F.when(F.col("n_invalid") > 0, F.lit("invalid_members"))))
    return v.select("batch_id", "n_requests", "n_invalid", reasons.alias("reasons"))


def grid_checks(date="prediction_date", horizon="horizon_days", resolution="grid_resolution"):
    """(errors, effective horizon, effective resolution) of a grid request."""
    h = F.coalesce(F.col(horizon), F.lit(DEFAULT_HORIZON)).cast("int")
    n = F.coalesce(F.col(resolution), F.lit(DEFAULT_RESOLUTION)).cast("int")
    errors = F.array_compact(F.array(
        F.when(F.col(date).isNull(), F.lit("prediction_date")),
        F.when(~_range_ok(h, HORIZON_MIN, HORIZON_MAX), F.lit("horizon_days")),
        F.when(~_range_ok(n, RESOLUTION_MIN, RESOLUTION_MAX), F.lit("grid_resolution")),
    ))
    return errors, h, n


def validate_grids(grid_requests: DataFrame) -> DataFrame:
    errors, h, n = grid_checks()
    return (grid_requests.withColumn("horizon_days", h).withColumn("grid_resolution", n)
                         .withColumn("errors", errors)
                         .withColumn("is_valid", F.size("errors") == 0))


def validate_areas(area_requests: DataFrame) -> DataFrame:
    """Checks of a lattice request: centre in the box, radius >= 0, grid_size >= 1, a valid
    hour (0..23), weekday (0..6) and month (1..12), all present."""
    checks = [
        ("center", in_box("center_latitude", "center_longitude")),
        ("radius_km", is_finite("radius_km") & F.coalesce(F.col("radius_km") >= 0, F.lit(False))),
        ("grid_size", F.coalesce(F.col("grid_size") >= 1, F.lit(False))),
        ("hour", _range_ok(F.col("hour"), 0, 23)),
        ("day_of_week", _range_ok(F.col("day_of_week"), 0, 6)),
        ("month", _range_ok(F.col("month"), 1, 12)),
    ]
    errors = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks]))
    return area_requests.withColumn("errors", errors).withColumn("is_valid", F.size("errors") == 0)
