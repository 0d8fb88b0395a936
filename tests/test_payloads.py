"""Payload parsing and refusals agree with a plain-Python reading of the same rules."""

import datetime as dt
import json
import math
import re
import time

import duckdb
import pytest

from conftest import data_dir
from gridcast.plans import payloads
from gridcast.sources import payloads as parsing

POINT = ("/api/v1/predictions/", "/api/v1/predictions")
BATCH = "/api/v1/predictions/batch"
GRID = "/api/v1/predictions/grid"


def _load(body):
    if body is None or body.startswith("﻿"):
        return False, None
    try:
        return True, json.loads(body.strip(" \t\n\r"))
    except ValueError:
        return False, None


def _num(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return None


def _whole(v):
    d = _num(v)
    if d is None or math.isnan(d) or math.isinf(d) or d != math.floor(d) or abs(d) >= 2 ** 31:
        return None
    return int(d)


def _date(v):
    if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def _point(obj):
    if not isinstance(obj, dict):
        return None, None, None, None, False
    lat, lon = _num(obj.get("latitude")), _num(obj.get("longitude"))
    date = _date(obj.get("prediction_date"))
    h = _whole(obj["horizon_days"]) if "horizon_days" in obj else 7
    return lat, lon, date, h, None not in (lat, lon, date, h)


def _ok_point(obj):
    lat, lon, date, h, ok = _point(obj)
    return ok and 41.64 <= lat <= 42.02 and -87.94 <= lon <= -87.52 and 1 <= h <= 30


def _rows(d):
    con = duckdb.connect()
    return con.execute(f"SELECT DISTINCT payload_id, route, body FROM read_parquet('{d}/request_payloads.parquet')").fetchall()


def expected_ingest(d):
    out = set()
    for pid, route, body in _rows(d):
        if route not in POINT and route != BATCH:
            continue
        readable, v = _load(body)
        if route in POINT:
            items = [v] if readable and isinstance(v, dict) else None
        else:
            reqs = v.get("requests") if readable and isinstance(v, dict) else None
            items = reqs if isinstance(reqs, list) and reqs else None
        if items is None:
            out.add((pid, None, None, None, None, None, False))
            continue
        for pos, item in enumerate(items):
            lat, lon, date, h, ok = _point(item)
            out.add((pid, pos, lat, lon, date, h, ok))
    return out


def expected_rejects(d):
    out = set()
    for pid, route, body in _rows(d):
        if route not in POINT and route not in (BATCH, GRID):
            out.add((pid, "unknown_route"))
            continue
        readable, v = _load(body)
        if not readable:
            out.add((pid, "unreadable"))
            continue
        if route == BATCH:
            reqs = v.get("requests") if isinstance(v, dict) else None
            if not isinstance(reqs, list):
                out.add((pid, "bad_shape"))
            elif not 1 <= len(reqs) <= 100:
                out.add((pid, "bad_batch_size"))
            elif not all(_ok_point(x) for x in reqs):
                out.add((pid, "invalid_fields"))
        elif not isinstance(v, dict):
            out.add((pid, "bad_shape"))
        elif route in POINT:
            if not _ok_point(v):
                out.add((pid, "invalid_fields"))
        else:
            date = _date(v.get("prediction_date"))
            h = _whole(v["horizon_days"]) if "horizon_days" in v else 7
            n = _whole(v["grid_resolution"]) if "grid_resolution" in v else 10
            if date is None or h is None or n is None or not 1 <= h <= 30 or not 5 <= n <= 50:
                out.add((pid, "invalid_fields"))
    return out


def _f(x):
    return None if x is None else round(float(x), 9)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_ingest_matches_python_reading(spark, scale):
    d = data_dir(scale)
    got = {(r.payload_id, r.pos, _f(r.latitude), _f(r.longitude), r.prediction_date, r.horizon_days, r.parse_ok)
           for r in payloads.request_ingest(spark, d).collect()}
    exp = {(p, pos, _f(a), _f(b), c, h, ok) for p, pos, a, b, c, h, ok in expected_ingest(d)}
    assert got == exp


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_rejects_match_python_reading(spark, scale):
    d = data_dir(scale)
    got = {(r.payload_id, r.reason) for r in payloads.payload_rejects(spark, d).collect()}
    assert got == expected_rejects(d)


def test_failed_rows_say_why(spark):
    d = data_dir("odd")
    bad = [r for r in payloads.request_ingest(spark, d).collect() if not r.parse_ok]
    assert bad and all(r.parse_error for r in bad)


def test_forecasts_cover_accepted_payloads_only(spark):
    d = data_dir("odd")
    rows = payloads.payload_forecast_job(spark, d).collect()
    refused = {p for p, _ in expected_rejects(d)}
    assert rows and not {r.payload_id for r in rows} & refused
    assert {r.kind for r in rows} <= {"point", "batch", "grid"}


def test_only_whole_json_counts(spark):
    from pyspark.sql import functions as F
    from gridcast.functions.text import is_json
    good = ['{"a": 1}', ' {"a":1,"a":2}\n', "[1]", "null", "3", '"x"', "true"]
    # Damaged on purpose for this test.
    bad = ['{"a":1} trailing', '{"a":1}{}', "{'a': 1}", '{"a": NaN}', "1],\"c\":[2", "", " ", "{", None]
    rows = spark.createDataFrame([(t, True) for t in good] + [(t, False) for t in bad], "t string, want boolean")
    assert rows.where(is_json(F.col("t")) != F.col("want")).collect() == []


def test_numbers_and_members_are_read_strictly(spark):
    import json
    from pyspark.sql import functions as F
    from gridcast.settings import BATCH_ROUTE, POINT_ROUTES
    from gridcast.sources import payloads as pl
    point = {"latitude": "41.8", "longitude": -87.7, "prediction_date": "2025-01-01"}
    bodies = [(1, POINT_ROUTES[0], json.dumps(point))]
    bodies += [(10 + i, POINT_ROUTES[0], json.dumps({**point, "latitude": v})) for i, v in enumerate(("41.8d", "0x1.4e666p5", "NaN", True))]
    bodies += [(2, BATCH_ROUTE, json.dumps({"requests": [point]})), (20, BATCH_ROUTE, json.dumps({"requests": [json.dumps(point)]}))]
    rows = pl.ingest(spark.createDataFrame(bodies, "payload_id long, route string, body string")).collect()
    assert {r.payload_id for r in rows if r.parse_ok} == {1, 2}


def test_members_given_as_text_are_refused_whatever_else_the_body_holds(spark):
    """Made-up bodies whose members are strings that hold an object's JSON text."""
    member = '{"latitude":41.8,"longitude":-87.7,"prediction_date":"2025-01-02"}'
    text = member.replace('"', '\\"')
    bodies = [f'{{"requests":["{text}"]}}', f'{{"a":1,"a":2,"requests":["{text}",{member}]}}', f'{{"requests":["\\n \\u007b{text[1:]}"]}}',
              f'{{"requests": [ {member} , " {text}"]}}', '{"requests":["{}",{}]}']
    df = spark.createDataFrame([(i, BATCH, b) for i, b in enumerate(bodies)], "payload_id long, route string, body string")
    got = {(r.payload_id, r.pos): r.parse_error for r in parsing.ingest(df).collect()}
    no_object = "missing or bad: not an object"
    assert got == {(0, 0): no_object, (1, 0): no_object, (1, 1): None, (2, 0): no_object, (3, 0): None, (3, 1): no_object,
                   (4, 0): no_object, (4, 1): "missing or bad: latitude, longitude, prediction_date"}


def test_a_long_batch_is_parsed_once(spark):
    member = '{"latitude":41.8,"longitude":-87.7,"prediction_date":"2025-01-02"}'
    df = spark.createDataFrame([(1, BATCH, f'{{"requests":[{",".join([member] * 20_000)}]}}')], "payload_id long, route string, body string")
    # Took minutes when every member parsed the body again.
    began = time.monotonic()
    assert parsing.ingest(df).where("parse_ok").count() == 20_000
    assert time.monotonic() - began < 60
