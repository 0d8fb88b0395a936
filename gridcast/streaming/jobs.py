"""Streaming jobs: forecasts, request and payload screening, and incident history upkeep.

Every job takes its source path, output paths and a checkpoint folder, and returns the
started ``StreamingQuery``. State (seen ids, current incident versions) lives in the
checkpoint, so a stopped job resumes where it left off and the final result does not depend
on how the input was cut into micro-batches.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridcast.functions.calendar import month_text
from gridcast.functions.grid import in_box, with_cells
from gridcast.operators import forecast as fc
from gridcast.operators.history import version_key, version_order
from gridcast.operators.requests import single_requests, validate_points
from gridcast.plans.payloads import answers
from gridcast.session import keep
from gridcast.settings import MODEL_GRID, RASTER_GRID
from gridcast.sources import payloads as pl
from gridcast.sources.months import MONTH, in_months, replace_months
from gridcast.sources.registry import ScoringModel
from gridcast.sources.tables import INCIDENTS
from gridcast.streaming.io import BATCH_COLUMN, latest_per_key, read_log, read_stream, write_micro_batch

FORECAST_COLUMNS = ["request_id", "latitude", "longitude", "cell_id", "prediction_date", "predicted_count",
                    "confidence_lower", "confidence_upper", "risk_level", "model_version",
                    "prediction_timestamp"]
REJECT_COLUMNS = ["request_id", "latitude", "longitude", "prediction_date", "horizon_days", "reasons"]
ALERT_COLUMNS = ["request_id", "cell_id", "prediction_date", "predicted_count", "confidence_upper",
                 "model_version"]


def _start(writer, trigger: str | None):
    if trigger == "once" or trigger is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger).start()


# ---- requests ------------------------------------------------------------------------


def request_dedupe_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                          trigger: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Pass requests on once per request_id; seen ids are kept in checkpointed state."""
    s = read_stream(spark, source, "forecast_requests", max_files).dropDuplicates(["request_id"])
    w = (s.writeStream.format("parquet").option("path", output)
          .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(w, trigger)


def _scored(batch: DataFrame, model: ScoringModel, as_of):
    v = validate_points(batch)
    good = fc.stamp(fc.score_points(v.where("is_valid"), model), as_of).select(*FORECAST_COLUMNS)
    bad = v.where(~F.col("is_valid")).select(*REJECT_COLUMNS[:-1], F.col("errors").alias("reasons"))
    return good, bad


def forecast_stream(spark: SparkSession, source: str, model: ScoringModel, as_of, output: str,
                    rejects: str, checkpoint: str, trigger: str | None = None,
                    max_files: int | None = None) -> StreamingQuery:
    """Score single requests as they arrive; forecasts and rejects go to two change logs.

    The model is fixed when the query starts. Repeated request_ids are dropped against
    checkpointed state, so a retry in a later micro-batch or after a restart scores nothing.
    """
    s = single_requests(read_stream(spark, source, "forecast_requests", max_files)).dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, bad = _scored(batch, model, as_of)
        write_micro_batch(good, output, batch_id)
        write_micro_batch(bad, rejects, batch_id)
        batch.unpersist()

    w = s.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _start(w, trigger)


def risk_alert_stream(spark: SparkSession, source: str, model: ScoringModel, as_of, output: str,
                      checkpoint: str, trigger: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Append an alert for each new single request whose forecast is critical."""
    s = single_requests(read_stream(spark, source, "forecast_requests", max_files)).dropDuplicates(["request_id"])
    valid = validate_points(s).where("is_valid")
    alerts = (fc.stamp(fc.score_points(valid, model), as_of).where(F.col("risk_level") == "critical")
              .select(*ALERT_COLUMNS))
    w = (alerts.writeStream.format("parquet").option("path", output)
               .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(w, trigger)


def payload_reject_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                          trigger: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Quarantine refused payloads with their reason; redeliveries are dropped by state."""
    s = read_stream(spark, source, "request_payloads", max_files).dropDuplicates(["payload_id"])
    out = pl.refused(s)
    w = (out.writeStream.format("parquet").option("path", output)
            .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(w, trigger)


def payload_forecast_stream(spark: SparkSession, source: str, model: ScoringModel, as_of, output: str,
                            rejects: str, checkpoint: str, trigger: str | None = None,
                            max_files: int | None = None) -> StreamingQuery:
    """Answer raw point, batch and grid bodies as they arrive; forecasts and refused payloads go
    to two change logs. Redeliveries are dropped against checkpointed state, however late."""
    s = read_stream(spark, source, "request_payloads", max_files).dropDuplicates(["payload_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        with answers(batch, model, as_of) as (forecasts, refused):
            write_micro_batch(forecasts, output, batch_id)
            write_micro_batch(refused, rejects, batch_id)

    return _start(s.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint), trigger)


# ---- incidents -----------------------------------------------------------------------

# Columns the upsert stream keeps per incident. They come first in the version order, so that
# tied versions are resolved as in the full current table.
UPSERT_COLUMNS = ["crime_type", "location_type", "latitude", "longitude", "arrest", "crime_count", "occurred_at"]


def incident_upsert_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                           trigger: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Keep each incident's latest version in state and log every change of it.

    The state holds, per incident_id, the greatest version (updated_at, source_month, rest)
    version; older or repeated deliveries leave it as it is. Each micro-batch logs the
    current versions of the incidents it touched (see ``history_from_log``).
    """
    s = read_stream(spark, source, "incidents", max_files)
    latest = s.groupBy("incident_id").agg(F.max(version_key(UPSERT_COLUMNS)).alias("v"))
    flat = latest.select("incident_id", "v.updated_at", "v.source_month", *[f"v.{c}" for c in UPSERT_COLUMNS])
    w = (flat.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, bid: write_micro_batch(df, output, bid)))
    return _start(w, trigger)


CONTRIB_SCHEMA = "cell_id int, incident_date date, raster_lat int, raster_lon int, offences long, incidents long"
# Columns a version contributes to counts through; versions are ordered by them after
# (updated_at, source_month), and only they are kept in state and in the versions log.
CONTRIB_COLUMNS = ["occurred_at", "latitude", "longitude", "crime_count"]
_COMPARED = version_order(CONTRIB_COLUMNS)


def _contribution(df: DataFrame, sign: int) -> DataFrame:
    """Offences and incident count a version adds to its cell-day and raster cell."""
    located = with_cells(with_cells(df.where(in_box("latitude", "longitude")), grid=MODEL_GRID),
                         grid=RASTER_GRID, prefix="r_")
    return located.select(
        "cell_id", F.to_date("occurred_at").alias("incident_date"),
        F.col("r_lat_bin").alias("raster_lat"), F.col("r_lon_bin").alias("raster_lon"),
        (F.coalesce(F.col("crime_count"), F.lit(0)) * F.lit(sign)).alias("offences"),
        F.lit(sign).cast("long").alias("incidents"))


def incident_contribution_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                                 trigger: str | None = None, max_files: int | None = None,
                                 then=None) -> StreamingQuery:
    """Log how each delivery changes offence totals per cell-day and per raster cell.

    Checkpointed state holds each incident's current version (a JVM-side max aggregate in
    update mode). Each micro-batch compares the versions it touched with those logged before
    it: a first delivery adds its contribution, a correction subtracts the previous version's
    and adds the new one, a repeat or an older version changes nothing. The micro-batch then
    logs its new versions and its net changes per cell-day and raster cell; a replayed
    micro-batch reads only earlier micro-batches and rewrites the same folders. Summing the
    change log gives current totals (``cell_count_stream``, ``raster_from_log``).
    ``then(batch_id)`` is called once a micro-batch is logged.
    """
    s = read_stream(spark, source, "incidents", max_files)
    latest = s.groupBy("incident_id").agg(F.max(version_key(CONTRIB_COLUMNS)).alias("v"))
    flat = latest.select("incident_id", *[F.col(f"v.{c}").alias(c) for c in _COMPARED])
    versions_root, deltas_root = f"{output.rstrip('/')}/versions", f"{output.rstrip('/')}/changes"
    fields = {f.name: f for f in INCIDENTS.fields}
    version_schema = StructType([fields["incident_id"]] + [fields[c] for c in _COMPARED])

    def handle(touched: DataFrame, batch_id: int) -> None:
        log = read_log(spark, versions_root, version_schema)
        earlier = log.where(F.col("micro_batch") < batch_id).join(touched.select("incident_id"), "incident_id",
                                                                 "left_semi")
        prev = latest_per_key(earlier, ["incident_id"]).persist()
        prev_keys = prev.select("incident_id", F.struct(*_COMPARED).alias("prev_v"))
        changed = (touched.join(prev_keys, "incident_id", "left")
                   .where(~F.struct(*_COMPARED).eqNullSafe(F.col("prev_v")))
                   .select("incident_id", *_COMPARED)).persist()
        old = prev.join(changed.select("incident_id"), "incident_id", "left_semi")
        deltas = (_contribution(old, -1).unionByName(_contribution(changed, 1))
                  .groupBy("cell_id", "incident_date", "raster_lat", "raster_lon")
                  .agg(F.sum("offences").alias("offences"), F.sum("incidents").alias("incidents")))
        write_micro_batch(changed, versions_root, batch_id)
        write_micro_batch(deltas, deltas_root, batch_id)
        for d in (changed, prev):
            d.unpersist()
        if then is not None:
            then(batch_id)

    w = (flat.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(handle))
    return _start(w, trigger)


def _upsert_counts(spark: SparkSession, output: str, batch_id: int) -> None:
    """Bring the counts of all months that a micro-batch changed up to date.

    They are summed anew from the change log, so a replayed micro-batch leaves the same table.
    """
    log = (read_log(spark, f"{output}/changes", StructType.fromDDL(CONTRIB_SCHEMA))
           .where(F.col(BATCH_COLUMN) <= batch_id).withColumn(MONTH, month_text("incident_date")))
    months = keep(log.where(F.col(BATCH_COLUMN) == batch_id).select(MONTH).distinct())
    counts = (in_months(log, months).groupBy(MONTH, "cell_id", "incident_date")
              .agg(F.sum("offences").alias("crime_count"), F.sum("incidents").alias("n")).where("n > 0"))
    replace_months(keep(counts.select("cell_id", "incident_date", "crime_count", MONTH)), months, f"{output}/counts")


def cell_count_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                      trigger: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Keep a table of current offences per cell and day, in ``output``/counts by month.

    A correction that moves an incident changes its old day too; no delivery is too late. Only
    the months that a micro-batch changes are rewritten.
    """
    output = output.rstrip("/")
    return incident_contribution_stream(spark, source, output, checkpoint, trigger, max_files,
                                        then=lambda batch_id: _upsert_counts(spark, output, batch_id))


LATE_SCHEMA = "incident_id long, occurred_at timestamp_ntz, updated_at timestamp_ntz, source_month string"


def first_delivery_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                          trigger: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Keep each incident's first delivery (least updated_at) in state and log its changes.

    An out-of-order delivery with an earlier updated_at replaces the first delivery; later
    versions leave it as it is. ``late_incidents_from_log`` reads the latest logged value.
    """
    s = read_stream(spark, source, "incidents", max_files)
    first = s.groupBy("incident_id").agg(F.min(version_key(["occurred_at", "updated_at"])).alias("v"))
    flat = first.select("incident_id", "v.occurred_at", "v.updated_at", "v.source_month")
    w = (flat.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, bid: write_micro_batch(df, output, bid)))
    return _start(w, trigger)


def _close_days(spark: SparkSession, output: str, batch_id: int, wait_days: int) -> None:
    """Write the counts of the days that a micro-batch closes, and its changes to days closed before."""
    log = (read_log(spark, f"{output}/changes", StructType.fromDDL(CONTRIB_SCHEMA))
           .where(F.col(BATCH_COLUMN) <= batch_id))
    newest = log.where("incidents > 0").agg(
        F.max(F.when(F.col(BATCH_COLUMN) < batch_id, F.col("incident_date"))), F.max("incident_date")).first()
    before, now = (F.lit(day - timedelta(days=wait_days) if day else date(1000, 1, 1)) for day in newest)
    day = F.col("incident_date")
    closing = (day >= before) & (day < now)
    late = (F.col(BATCH_COLUMN) == batch_id) & (day < before)
    for rows, name in ((closing, "days"), (late, "late")):
        counts = (log.where(rows).groupBy("cell_id", "incident_date")
                  .agg(F.sum("incidents").alias("n_incidents"), F.sum("offences").alias("crime_count")))
        write_micro_batch(counts.where("n_incidents <> 0 or crime_count <> 0"), f"{output}/{name}", batch_id)


def windowed_count_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                          wait_days: int = 30, trigger: str | None = None,
                          max_files: int | None = None) -> StreamingQuery:
    """Tumbling one-day incident and offence counts per cell, each written once, when its day closes.

    The watermark trails the latest occurrence seen by ``wait_days``; a day closes when it passes.
    What later deliveries and corrections change in a closed day goes to a table of its own, so
    that both together give the exact counts of all closed days however the input was cut into
    micro-batches. Spark's own watermark would drop such rows unseen.
    """
    output = output.rstrip("/")
    return incident_contribution_stream(spark, source, output, checkpoint, trigger, max_files,
                                        then=lambda batch_id: _close_days(spark, output, batch_id, wait_days))
