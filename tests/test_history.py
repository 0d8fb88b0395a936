"""History laws: totals are conserved and every dropped incident is accounted for."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from gridcast.operators.history import current_history
from gridcast.plans import history
from gridcast.sources.tables import INCIDENTS
from gridcast.streaming import jobs, results


def test_raster_and_training_totals_match_kept_incidents(spark):
    d = data_dir("odd")
    kept = history.incident_history_load(spark, d).where("location_ok")
    total = kept.agg(F.coalesce(F.sum("crime_count"), F.lit(0))).first()[0]
    assert history.raster_job(spark, d).agg(F.sum("crime_count")).first()[0] == total
    assert history.training_counts(spark, d).agg(F.sum("crime_count")).first()[0] == total
    monthly = history.raster_by_month(spark, d).agg(F.sum("crime_count")).first()[0]
    assert monthly == total


def test_dropped_incidents_are_quarantined(spark):
    d = data_dir("odd")
    cur = history.incident_history_load(spark, d)
    dropped = {r.incident_id for r in cur.where(~F.col("location_ok")).select("incident_id").collect()}
    quarantined = {r.incident_id for r in history.incident_quarantine(spark, d).collect()}
    assert dropped <= quarantined


def test_label_case_and_spaces_do_not_matter(spark):
    d = data_dir("odd")
    types = {r.crime_type for r in history.incident_history_load(spark, d).select("crime_type").distinct().collect()}
    assert all(t is None or (t == t.strip().upper() and t) for t in types)


def test_feature_vectors_are_one_hot(spark):
    d = data_dir("odd")
    rows = history.feature_table(spark, d).collect()
    assert rows
    widths = {(len(r.crime_type_vec), len(r.location_type_vec), len(r.day_of_week_vec)) for r in rows}
    assert len(widths) == 1
    for r in rows:
        assert sum(r.crime_type_vec) <= 1 and sum(r.location_type_vec) <= 1 and sum(r.day_of_week_vec) == 1


def _tied_versions(spark, *labels):
    """Versions of one incident that differ in label, arrest flag and time of occurrence only (made up)."""
    rows = [dict.fromkeys(INCIDENTS.names) | {
        "incident_id": 1, "updated_at": dt.datetime(2024, 1, 2), "source_month": "2024-01", "latitude": 41.8,
        "longitude": -87.6, "occurred_at": dt.datetime(2024, 1, 1), "crime_type": label, "arrest": i == 0}
        for i, label in enumerate(labels)]
    return spark.createDataFrame([tuple(r[c] for c in INCIDENTS.names) for r in rows], INCIDENTS)


def test_case_and_spaces_do_not_decide_between_tied_versions(spark):
    for labels in (("THEFT", "BATTERY"), ("THEFT", "battery"), (" theft", "BATTERY"), ("Theft ", "battery")):
        row = current_history(_tied_versions(spark, *labels)).first()
        assert (row.crime_type, row.arrest) == ("THEFT", True), labels
    # Equal but for case and spaces: the arrest flag decides, not the raw text.
    assert current_history(_tied_versions(spark, "THEFT", "theft")).first().arrest
    assert current_history(_tied_versions(spark, "theft", "THEFT")).first().arrest


def test_stream_and_batch_agree_on_tied_versions(spark, tmp_path):
    raw = _tied_versions(spark, "ARSON", "theft")
    raw = raw.unionByName(raw.withColumn("occurred_at", F.lit("2024-01-01 05:00:00").cast("timestamp_ntz"))
                          .withColumn("crime_type", F.lit("arson")))
    raw.repartition(3).write.parquet(str(tmp_path / "incidents"))
    log = str(tmp_path / "log")
    jobs.incident_upsert_stream(spark, str(tmp_path / "incidents"), log, str(tmp_path / "state"),
                                max_files=1).awaitTermination()
    streamed = results.history_from_log(spark, log)
    assert streamed.collect() == current_history(raw).select(*streamed.columns).collect()
