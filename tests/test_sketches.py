"""Approximate summaries stay within their stated error of the exact answers."""

from conftest import data_dir
from gridcast.plans import history, sketches
from sql_check import duckdb_rows
from gridcast.plans import sql_text as q


def test_distinct_cases_within_five_percent(spark):
    d = data_dir("sf0.01")
    got = {r.cell_id: r.n_cases for r in sketches.approx_distinct_cases(spark, d).collect()}
    _, rows = duckdb_rows(f"""SELECT {q.lat_bin()} * 10 + {q.lon_bin()} AS c, count(DISTINCT case_number)
                             FROM incidents WHERE {q.in_box()} GROUP BY 1""", d)
    exact = dict(rows)
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n


def test_daily_count_quantiles_have_the_right_rank(spark):
    d = data_dir("sf0.01")
    tc = {}
    for r in history.training_counts(spark, d).select("cell_id", "crime_count").collect():
        tc.setdefault(r.cell_id, []).append(r.crime_count)
    for r in sketches.approx_daily_count_quantiles(spark, d).collect():
        values = sorted(tc[r.cell_id])
        n = len(values)
        assert r.n_days == n
        for qv, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - qv * n) for k in ranks) <= 0.01 * n + 1


def test_top_blocks_are_the_heavy_hitters(spark):
    d = data_dir("sf0.01")
    _, rows = duckdb_rows(f"SELECT block, count(*) FROM ({q.latest(['block'])}) GROUP BY 1", d)
    exact = dict(rows)
    n = sum(exact.values())
    got = {r.block: r.est_incidents for r in sketches.approx_top_blocks(spark, d).collect()}
    for b, c in exact.items():
        if c >= 0.01 * n:
            assert b in got
    for b, est in got.items():
        assert exact[b] >= 0.005 * n
        assert abs(est - exact[b]) <= 0.005 * n


def test_report_delay_quantiles_have_the_right_rank(spark):
    d = data_dir("sf0.01")
    _, rows = duckdb_rows(f"""SELECT year(occurred_at), (epoch_us(updated_at) - epoch_us(occurred_at)) / 3600000000.0
                             FROM ({q.first(['occurred_at', 'updated_at'])})""", d)
    by_year = {}
    for y, h in rows:
        by_year.setdefault(y, []).append(float(h))
    for r in sketches.approx_report_delay_quantiles(spark, d).collect():
        values = sorted(by_year[r.year])
        n = len(values)
        assert r.n_incidents == n
        for qv, got in ((0.5, r.p50_hours), (0.95, r.p95_hours), (0.99, r.p99_hours)):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert ranks and min(abs(k - qv * n) for k in ranks) <= 0.01 * n + 1
