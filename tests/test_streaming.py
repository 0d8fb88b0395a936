"""Streaming jobs: after draining, with a restart in the middle and any micro-batch size,
the result equals the batch result."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from gridcast.plans import forecasts, history, payloads
from gridcast.plans import jobs as plans_jobs
from gridcast.plans.common import DEFAULT_AS_OF, registry
from gridcast.sources.registry import load_model
from gridcast.streaming import catchup, jobs, results, watch
from sql_check import compare


def _deliveries(table_path, out_dir, key, parts):
    """Split a table into delivery files by ``key`` (in its sorted order), into ``parts`` groups,
    and add a second copy of the first group's rows to the last one as redeliveries."""
    t = pq.read_table(table_path)
    values = sorted(v for v in set(t.column(key).to_pylist()) if v is not None)
    groups = [values[i::parts] for i in range(parts)]
    files = []
    for i, g in enumerate(groups):
        mask = pc.is_in(t.column(key), value_set=__import__("pyarrow").array(g))
        if i == 0:
            mask = pc.or_(mask, pc.is_null(t.column(key)))
        part = t.filter(mask)
        if i == parts - 1:
            first = t.filter(pc.is_in(t.column(key), value_set=__import__("pyarrow").array(groups[0])))
            part = __import__("pyarrow").concat_tables([part, first])
        path = os.path.join(out_dir, f"delivery-{i:03d}.parquet")
        pq.write_table(part, path)
        files.append(path)
    return files


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


@pytest.mark.parametrize("first_batch,files_per_trigger", [(2, 1), (4, 3)])
def test_incident_streams_survive_restart(spark, tmp_path, first_batch, files_per_trigger):
    d = data_dir("odd")
    staged = tmp_path / "staged"
    staged.mkdir()
    landing = tmp_path / "landing"
    landing.mkdir()
    files = _deliveries(f"{d}/incidents.parquet", str(staged), "source_month", 6)
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    up_ck, up_out = str(tmp_path / "up_ck"), str(tmp_path / "up_out")
    late_ck, late_out = str(tmp_path / "late_ck"), str(tmp_path / "late_out")

    def drain():
        _run(jobs.cell_count_stream(spark, str(landing), out, ck, max_files=files_per_trigger))
        _run(jobs.incident_upsert_stream(spark, str(landing), up_out, up_ck, max_files=files_per_trigger))
        _run(jobs.first_delivery_stream(spark, str(landing), late_out, late_ck, max_files=files_per_trigger))

    for f in files[:first_batch]:
        os.replace(f, landing / os.path.basename(f))
    drain()
    for f in files[first_batch:]:
        os.replace(f, landing / os.path.basename(f))
    drain()
    assert compare(results.cell_counts(spark, out), catchup.STREAMING_CELL_COUNTS_SQL, d) == []
    assert compare(results.raster_from_log(spark, out), catchup.STREAMING_RASTER_SQL, d) == []
    assert compare(results.history_from_log(spark, up_out), catchup.STREAMING_INCIDENT_UPSERT_SQL, d) == []
    assert compare(results.late_incidents_from_log(spark, late_out), catchup.STREAMING_LATE_INCIDENTS_SQL, d) == []


def test_forecast_stream_drops_retries_across_restart(spark, tmp_path):
    d = data_dir("odd")
    staged, landing = tmp_path / "staged", tmp_path / "landing"
    staged.mkdir()
    landing.mkdir()
    files = _deliveries(f"{d}/forecast_requests.parquet", str(staged), "received_at", 4)
    model = load_model(registry(spark, d), "mdl-1007")
    out, rej, ck = str(tmp_path / "f"), str(tmp_path / "r"), str(tmp_path / "ck")
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.replace(f, landing / os.path.basename(f))
        _run(jobs.forecast_stream(spark, str(landing), model, "2025-07-01 00:00:00", out, rej, ck, max_files=1))
    got = results.forecasts_from_log(spark, out)
    assert got.count() == got.select("request_id").distinct().count()
    assert compare(got, forecasts.POINT_FORECAST_SQL, d) == []
    rejected = results.rejects_from_log(spark, rej)
    assert rejected.count() > 0 and rejected.where("size(reasons) = 0").count() == 0


def test_request_dedupe_stream_keeps_one_copy(spark, tmp_path):
    d = data_dir("odd")
    staged, landing = tmp_path / "staged", tmp_path / "landing"
    staged.mkdir()
    landing.mkdir()
    for f in _deliveries(f"{d}/forecast_requests.parquet", str(staged), "received_at", 3):
        os.replace(f, landing / os.path.basename(f))
    out, ck = str(tmp_path / "o"), str(tmp_path / "ck")
    _run(jobs.request_dedupe_stream(spark, str(landing), out, ck, max_files=1))
    assert compare(results.deduped_requests(spark, out), catchup.STREAMING_REQUEST_DEDUPE_SQL, d) == []


@pytest.mark.parametrize("files_per_trigger", [1, 4])
def test_closed_days_and_late_changes_add_up(spark, tmp_path, files_per_trigger):
    d = data_dir("odd")
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    _deliveries(f"{d}/incidents.parquet", str(landing), "source_month", 6)
    _run(jobs.windowed_count_stream(spark, str(landing), out, str(tmp_path / "ck"), max_files=files_per_trigger))
    days, late = (f(spark, out).collect() for f in (results.windowed_counts, results.late_window_changes))
    assert days and late
    assert len({(r.window_start, r.cell_id) for r in days}) == len(days)
    assert all((r.window_end - r.window_start).days == 1 for r in days)
    total = {}
    for r in days + late:
        key = r.window_start.date(), r.cell_id
        n, offences = total.get(key, (0, 0))
        total[key] = n + r.n_incidents, offences + r.crime_count
    last = max(total)[0]
    counts = str(tmp_path / "counts")
    _run(jobs.cell_count_stream(spark, str(landing), counts, str(tmp_path / "counts_ck")))
    exact = {(r.incident_date, r.cell_id): r.crime_count
             for r in results.cell_counts(spark, counts).collect() if r.incident_date <= last}
    assert {k: offences for k, (n, offences) in total.items() if n} == exact


def test_raw_bodies_are_answered_alike_by_job_and_stream(spark, tmp_path):
    d = data_dir("odd")
    expected = sorted(map(repr, payloads.payload_forecast_job(spark, d).collect()))
    refused = sorted(map(repr, payloads.payload_rejects(spark, d).collect()))
    assert expected and refused
    out = {name: str(tmp_path / name) for name in ("in", "f", "r", "state", "job_f", "job_r")}
    plans_jobs.payload_forecast_run(spark, "mdl-1007", DEFAULT_AS_OF, f"{d}/request_payloads.parquet",
                                    f"{d}/model_registry.parquet", out["job_f"], out["job_r"])
    assert sorted(map(repr, spark.read.parquet(out["job_f"]).collect())) == expected
    assert sorted(map(repr, spark.read.parquet(out["job_r"]).collect())) == refused

    os.mkdir(out["in"])
    files = _deliveries(f"{d}/request_payloads.parquet", out["in"], "payload_id", 3)
    held = str(tmp_path / "held.parquet")
    os.rename(files[-1], held)
    model = load_model(registry(spark, d), "mdl-1007")
    for _ in range(2):  # The second run resumes after a stop and reads redeliveries.
        _run(jobs.payload_forecast_stream(spark, out["in"], model, DEFAULT_AS_OF, out["f"], out["r"], out["state"],
                                          max_files=1))
        if os.path.exists(held):
            os.rename(held, files[-1])
    assert sorted(map(repr, results.payload_forecasts_from_log(spark, out["f"]).collect())) == expected
    assert sorted(map(repr, results.payload_rejects_from_log(spark, out["r"]).collect())) == refused


@pytest.mark.parametrize("first_batch,files_per_trigger,requests_first", [(2, 1, True), (3, 2, False)])
def test_watching_streams_survive_restart_and_disorder(spark, tmp_path, first_batch, files_per_trigger, requests_first):
    """Months are delivered far out of order here, so silences and counts have to be revised."""
    d = data_dir("odd")
    model = load_model(registry(spark, d), "mdl-1007")
    staged, landing = tmp_path / "staged", tmp_path / "landing"
    staged.mkdir()
    landing.mkdir()
    files = _deliveries(f"{d}/incidents.parquet", str(staged), "source_month", 4)
    out, beats = str(tmp_path / "out"), str(tmp_path / "beats")

    def ask():
        _run(watch.asked_forecasts_stream(spark, f"{d}/{{forecast_requests.parquet}}", model, out, str(tmp_path / "ck_asked")))

    def drain():
        _run(watch.accuracy_stream(spark, str(landing), out, str(tmp_path / "ck"), max_files=files_per_trigger))
        _run(watch.silent_beats_stream(spark, str(landing), beats, str(tmp_path / "ck_beats"), max_files=files_per_trigger))

    if requests_first:
        ask()
    for some in (files[:first_batch], files[first_batch:]):
        for f in some:
            os.replace(f, landing / os.path.basename(f))
        drain()
    if not requests_first:
        ask()
    assert compare(watch.forecast_accuracy(spark, out), catchup.STREAMING_FORECAST_ACCURACY_SQL, d) == []
    assert compare(watch.silent_beats(spark, beats), catchup.STREAMING_SILENT_BEATS_SQL, d) == []
