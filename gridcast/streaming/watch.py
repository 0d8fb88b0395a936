"""Streams that judge what has arrived so far: silent patrol beats and the accuracy of forecasts.

Deliveries come in any order, so each job keeps a small summary in which order plays no part, and
derives its results from that after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridcast.functions.grid import in_box, with_cells
from gridcast.operators import forecast as fc
from gridcast.operators.history import latest_versions, version_key
from gridcast.operators.requests import single_requests, validate_points
from gridcast.sources.registry import ScoringModel
from gridcast.sources.tables import INCIDENTS
from gridcast.streaming.io import BATCH_COLUMN, latest_per_key, read_log, read_stream, write_micro_batch
from gridcast.streaming.jobs import _start

SPANS = "beat string, span long, first_at timestamp_ntz, last_at timestamp_ntz"
ALERTS = "beat string, last_report_at timestamp_ntz, alert_at timestamp_ntz, withdrawn boolean"
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def silences(spans: DataFrame, silence_days: int) -> DataFrame:
    """(beat, last_report_at, alert_at): reports that nothing followed for ``silence_days``.

    ``spans`` has each beat's first and last report of every span of that length; within a span no
    silence can be long enough. A beat's last report counts once any other beat has reported later
    than its alert.
    """
    alert = F.col("last_at") + F.make_dt_interval(F.lit(silence_days))
    following = F.lead("first_at").over(Window.partitionBy("beat").orderBy("span"))
    newest = spans.agg(F.max("last_at")).first()[0]
    return (spans.select("beat", F.col("last_at").alias("last_report_at"), alert.alias("alert_at"), following.alias("next"))
            .where((F.col("next").isNull() | (F.col("next") > F.col("alert_at"))) & (F.lit(newest).cast("timestamp_ntz") > F.col("alert_at")))
            .drop("next"))


def silent_beats_stream(spark: SparkSession, source: str, output: str, checkpoint: str, silence_days: int = 14,
                        trigger: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Append an alert for each beat that has reported nothing for ``silence_days`` of event time.

    Checkpointed state holds, per beat and span of that length, the first and the last report, in
    whatever order they arrive. Each micro-batch logs the spans it changed and appends the alerts
    that are new. Where a late delivery fills a silence that was reported before, the alert is
    appended once more as withdrawn; ``silent_beats`` leaves both out. The summary grows with beats
    and weeks, not with incidents.
    """
    at = F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, updated_at)")
    spans = (read_stream(spark, source, "incidents", max_files)
             .groupBy("beat", F.floor(at / (silence_days * 86_400_000_000)).alias("span"))
             .agg(F.min("updated_at").alias("first_at"), F.max("updated_at").alias("last_at")))
    output = output.rstrip("/")

    def handle(changed: DataFrame, batch_id: int) -> None:
        write_micro_batch(changed, f"{output}/spans", batch_id)
        log = read_log(spark, f"{output}/spans", StructType.fromDDL(SPANS)).where(F.col(BATCH_COLUMN) <= batch_id)
        now = silences(latest_per_key(log, ["beat", "span"]), silence_days)
        before = silent_beats(spark, output, before=batch_id)
        keys = ["beat", "last_report_at"]
        new = now.join(before, keys, "left_anti").withColumn("withdrawn", F.lit(False))
        gone = before.join(now, keys, "left_anti").withColumn("withdrawn", F.lit(True))
        write_micro_batch(new.unionByName(gone), f"{output}/alerts", batch_id)

    w = spans.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _start(w, trigger)


def silent_beats(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """The alerts that stand, one for each silence."""
    log = read_log(spark, f"{output.rstrip('/')}/alerts", StructType.fromDDL(ALERTS))
    log = log if before is None else log.where(F.col(BATCH_COLUMN) < before)
    return latest_per_key(log, ["beat", "last_report_at"]).where("not withdrawn").select("beat", "last_report_at", "alert_at")


# ---- accuracy of forecasts ---------------------------------------------------------------

ASKED = ("request_id long, cell_id int, prediction_date date, horizon_days int, predicted_count double, "
         "confidence_lower double, confidence_upper double, risk_level string")
SETTLED = ("request_id long, cell_id int, settled_at timestamp_ntz, predicted_count double, actual_count long, "
           "within_interval boolean, risk_level string")
#: Columns of an incident that decide where and how much it counts.
VERSION = ["incident_id", "updated_at", "source_month", "latitude", "longitude", "crime_count", "occurred_at"]


def asked_forecasts_stream(spark: SparkSession, source: str, model: ScoringModel, output: str, checkpoint: str,
                           trigger: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Log the forecast of each valid single request, once per request_id, for ``accuracy_stream`` to settle."""
    asked = single_requests(read_stream(spark, source, "forecast_requests", max_files)).dropDuplicates(["request_id"])
    scored = fc.score_points(validate_points(asked).where("is_valid"), model).select(*StructType.fromDDL(ASKED).names)
    w = (scored.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda rows, batch_id: write_micro_batch(rows, f"{output.rstrip('/')}/asked", batch_id)))
    return _start(w, trigger)


def recorded(forecasts: DataFrame, versions: DataFrame, grace_days: int) -> DataFrame:
    """``forecasts`` with ``actual_count``: the offences of their cell over their horizon, as known
    ``grace_days`` after its last day.

    A version of an incident counts from the day after it was recorded to the day on which the next
    one was. Forecasts of one place and time are looked up once, and offences are summed per cell,
    day and day of recording first, so that busy places don't multiply.
    """
    following = F.lead("updated_at").over(Window.partitionBy("incident_id").orderBy(version_key(VERSION[3:])))
    placed = with_cells(versions.withColumn("until", following).where(in_box("latitude", "longitude")))
    known = lambda at, sign: F.struct(F.date_add(F.to_date(at), 1).alias("known"), (F.coalesce("crime_count", F.lit(0)) * sign).alias("offences"))
    changes = (placed.select("cell_id", F.to_date("occurred_at").alias("day"), F.inline(F.array(known("updated_at", 1), known("until", -1))))
               .where("known is not null").groupBy("cell_id", "day", "known").agg(F.sum("offences").alias("offences")))
    window = ["cell_id", "prediction_date", "horizon_days"]
    last = F.date_add("prediction_date", F.col("horizon_days") - 1)
    days = forecasts.select(*window).distinct().select("*", F.explode(F.sequence("prediction_date", last)).alias("day"))
    counts = (days.join(changes, ["cell_id", "day"]).where(F.col("known") <= F.date_add(last, 1 + grace_days))
              .groupBy(*window).agg(F.sum("offences").alias("actual_count")))
    return (forecasts.join(counts, window, "left").withColumn("actual_count", F.coalesce("actual_count", F.lit(0)))
            .withColumn("settled_at", F.date_add(last, 1 + grace_days).cast("timestamp_ntz")))


def _latest_settled(spark: SparkSession, output: str, before: int | None) -> DataFrame:
    log = read_log(spark, f"{output}/settled", StructType.fromDDL(SETTLED))
    return latest_per_key(log if before is None else log.where(F.col(BATCH_COLUMN) < before), ["request_id"])


def _settled(spark: SparkSession, output: str, batch_id: int | None, grace_days: int, wait_days: int) -> DataFrame:
    """Forecasts that are due ``wait_days`` before the newest record and not settled yet, and settled
    ones that change because a delivery of this micro-batch came later than that."""
    versions = read_log(spark, f"{output}/versions", StructType([f for c in VERSION for f in INCIDENTS if f.name == c]))
    versions = versions if batch_id is None else versions.where(F.col(BATCH_COLUMN) <= batch_id)
    days = latest_versions(versions, VERSION).where(in_box("latitude", "longitude")).agg(F.min("occurred_at"), F.max("occurred_at")).first()
    arrived = F.when(F.col(BATCH_COLUMN) == (-1 if batch_id is None else batch_id), F.col("updated_at"))
    newest, earliest = versions.agg(F.max("updated_at"), F.min(arrived)).first()
    first, last, clock, since = (F.lit(at).cast("timestamp_ntz") for at in (*days, newest, earliest))
    done = _latest_settled(spark, output, batch_id)
    last_day = F.date_add("prediction_date", F.col("horizon_days") - 1)
    final = done.where(F.coalesce(F.col("settled_at") <= since, F.lit(True)))
    due = (read_log(spark, f"{output}/asked", StructType.fromDDL(ASKED)).drop(BATCH_COLUMN)
           .join(final.select("request_id"), "request_id", "left_anti")
           .where((F.col("prediction_date") >= F.to_date(first)) & (last_day <= F.to_date(last))
                  & (F.date_add(last_day, 1 + grace_days + wait_days).cast("timestamp_ntz") <= clock)))
    rows = (recorded(due, versions, grace_days)
            .withColumn("within_interval", F.col("actual_count").between(F.col("confidence_lower"), F.col("confidence_upper")))
            .select(*StructType.fromDDL(SETTLED).names))
    return rows.join(done.select("request_id", "actual_count"), ["request_id", "actual_count"], "left_anti").select(*rows.columns)


def accuracy_stream(spark: SparkSession, source: str, output: str, checkpoint: str, grace_days: int = 14, wait_days: int = 31,
                    trigger: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Settle the forecasts in ``output`` against the incidents as they arrive.

    A forecast is due ``grace_days`` after its last day. Deliveries come out of order, so it is
    appended to the settled table ``wait_days`` of event time later, and ``forecast_accuracy`` adds
    those that still wait. Should a delivery come later than that and change a count, the forecast
    is appended anew and the latest row counts. It doesn't matter whether a request or its
    incidents arrive first. Each micro-batch reads seven narrow columns of the incident versions.
    """
    output = output.rstrip("/")

    def handle(rows: DataFrame, batch_id: int) -> None:
        write_micro_batch(rows, f"{output}/versions", batch_id)
        write_micro_batch(_settled(spark, output, batch_id, grace_days, wait_days), f"{output}/settled", batch_id)

    versions = read_stream(spark, source, "incidents", max_files).select(*VERSION)
    return _start(versions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle), trigger)


def forecast_accuracy(spark: SparkSession, output: str, grace_days: int = 14) -> DataFrame:
    """Each forecast that is due, with what was recorded by then and whether its interval held."""
    output = output.rstrip("/")
    return _latest_settled(spark, output, None).unionByName(_settled(spark, output, None, grace_days, 0))
