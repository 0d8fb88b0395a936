"""Monthly retraining against a plain NumPy fit on the rows delivered in time, and the nowcast's laws."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from gridcast.operators import history as hist
from gridcast.plans import history, retraining
from gridcast.sources.tables import read_table
from test_fit import _numpy_fit


def _known_frame(spark, tables_dir, month_start):
    """Features and offences of every cell-day before ``month_start``, from rows delivered before it."""
    raw = read_table(spark, tables_dir, "incidents").where(F.col("updated_at") < F.lit(month_start))
    rows = hist.located(hist.current_history(raw, columns=retraining.COUNTED_COLUMNS)).collect()
    first = min(r.incident_date for r in rows)
    n_days = (month_start.date() - first).days
    y = np.zeros((n_days, 100))
    for r in rows:
        if r.incident_date < month_start.date():
            y[(r.incident_date - first).days, r.cell_id] += r.crime_count or 0
    days = [first + dt.timedelta(days=i) for i in range(n_days)]
    X = [(1, c // 10, c % 10, d.weekday(), d.month) for d in days for c in range(100)]
    return np.array(X, dtype=float), y.ravel()


@pytest.mark.parametrize("start", [dt.datetime(2024, 2, 1), dt.datetime(2025, 5, 1)])
def test_each_month_is_forecast_from_what_was_known(spark, start):
    d = data_dir("odd")
    X, y = _known_frame(spark, d, start)
    beta = _numpy_fit(X, y, 1.0, np.array([0, 1, 1, 1, 1.0]))
    final = [r for r in history.training_counts(spark, d).collect()
             if (r.incident_date.year, r.incident_date.month) == (start.year, start.month)]
    seen = np.array([r.crime_count for r in final], dtype=float)
    mu = np.exp(np.array([(1, r.lat_bin, r.lon_bin, r.day_of_week, r.month) for r in final], dtype=float) @ beta)
    got = retraining.monthly_retrain_backtest(spark, d).where(F.col("month") == start.strftime("%Y-%m")).first()
    assert (got.n_train, got.n_test) == (len(y), len(final))
    logs = np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / mu), 0.0)
    expected = [seen.mean(), mu.mean(), np.abs(seen - mu).mean(), (2 * (logs - (seen - mu))).mean()]
    assert np.allclose([got.mean_observed, got.mean_predicted, got.mae, got.deviance], expected, rtol=1e-7)


def test_months_without_known_offences_have_no_row(spark):
    months = [r.month for r in retraining.monthly_retrain_backtest(spark, data_dir("odd"), "2019-11").collect()]
    assert months and min(months) > "2020-01" and len(months) == len(set(months))


def test_nowcast_ignores_repeats_and_ends_complete(spark, tmp_path):
    d = data_dir("odd")
    rows = retraining.reporting_nowcast_job(spark, d).orderBy("month").collect()
    assert rows[0].completeness == 1.0
    assert all(r.n_expected >= r.n_reported for r in rows)
    raw = read_table(spark, d, "incidents")
    later = raw.withColumn("updated_at", F.expr("updated_at + INTERVAL 1 DAY")).withColumn("latitude", F.lit(None).cast("double"))
    raw.unionByName(raw).unionByName(later).write.parquet(str(tmp_path / "incidents.parquet"))
    assert retraining.reporting_nowcast_job(spark, str(tmp_path)).orderBy("month").collect() == rows
