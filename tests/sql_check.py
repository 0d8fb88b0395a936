"""Run reference SQL with DuckDB over the same Parquet tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("incidents", "forecast_requests", "request_payloads", "grid_requests", "area_requests",
          "model_registry", "training_runs")


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((0, repr(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, sql: str, tables_dir: str, keys=None, max_report: int = 5):
    """Return a list of differences between the Spark result and the SQL result (empty when equal)."""
    cols, rows = duckdb_rows(sql, tables_dir)
    scols = spark_df.columns
    missing = [c for c in scols if c not in cols]
    if missing:
        return [f"columns missing from SQL: {missing}"]
    idx = [cols.index(c) for c in scols]
    expected = [tuple(_norm(r[i]) for i in idx) for r in rows]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    if len(expected) != len(got):
        return [f"row count: spark {len(got)} vs sql {len(expected)}"]
    expected.sort(key=_sort_key)
    got.sort(key=_sort_key)
    diffs = []
    for g, e in zip(got, expected):
        if not _close(g, e):
            diffs.append(f"spark {g} != sql {e}")
            if len(diffs) >= max_report:
                break
    return diffs
