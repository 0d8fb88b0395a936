"""Physical plans: scans read only needed columns, filters reach the scan, no Python in
history and report queries."""

from conftest import data_dir
from gridcast.plans import history, payloads, reports, requests, sketches


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_incident_scans_prune_columns(spark):
    d = data_dir("odd")
    for q in (history.grid_cell, history.training_counts, history.raster_job, reports.hour_weekday_profile,
              reports.daily_citywide_counts, history.incident_quarantine):
        plan = _plan(q(spark, d))
        assert "description" not in plan and "case_number" not in plan, q.__name__


def test_date_range_reaches_the_scan(spark):
    d = data_dir("odd")
    plan = _plan(history.incident_scan(spark, d, "2024-01-01", "2024-12-31"))
    assert "PushedFilters" in plan and "occurred_at" in plan.split("PushedFilters")[1].split("]")[0]


def test_batch_queries_stay_in_the_jvm(spark):
    d = data_dir("odd")
    for q in (history.incident_history_load, history.training_counts, reports.coordinate_quality_report,
              requests.validate_batches, payloads.payload_rejects, sketches.approx_distinct_cases):
        plan = _plan(q(spark, d))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, q.__name__
