"""Properties of binning and validation on generated coordinates, horizons and dates."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.functions.grid import with_cells
from gridcast.operators.requests import validate_points

coordinate = st.one_of(st.none(), st.just(float("nan")), st.floats(-200, 200, allow_nan=False),
                       st.sampled_from([41.64, 42.02, -87.94, -87.52, 41.83, -87.73, 0.0, 50.0]))


def _bin(x, lo, hi, n):
    return max(0, min(n - 1, math.floor((x - lo) / (hi - lo) * n)))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(coordinate, coordinate), min_size=1, max_size=40))
def test_binning_matches_the_rule(spark, points):
    df = spark.createDataFrame(points, "latitude double, longitude double")
    got = [(r.lat_bin, r.lon_bin, r.cell_id) for r in with_cells(df).collect()]
    for (lat, lon), (a, b, c) in zip(points, got):
        finite = all(v is not None and math.isfinite(v) for v in (lat, lon))
        if not finite:
            assert (a, b, c) == (None, None, None)
        else:
            ea, eb = _bin(lat, 41.64, 42.02, 10), _bin(lon, -87.94, -87.52, 10)
            assert (a, b, c) == (ea, eb, ea * 10 + eb)
            assert 0 <= c <= 99


horizon = st.one_of(st.none(), st.integers(-5, 400))
day = st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2026, 12, 31)))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(coordinate, coordinate, day, horizon), min_size=1, max_size=40))
def test_validation_matches_the_rule(spark, rows):
    data = [(i, lat, lon, d, h) for i, (lat, lon, d, h) in enumerate(rows)]
    df = spark.createDataFrame(data, "request_id long, latitude double, longitude double, "
                                     "prediction_date date, horizon_days int")
    got = {r.request_id: (r.errors, r.is_valid, r.horizon_days) for r in validate_points(df).collect()}
    for i, lat, lon, d, h in data:
        errors = []
        if lat is None or not math.isfinite(lat) or not 41.64 <= lat <= 42.02:
            errors.append("latitude")
        if lon is None or not math.isfinite(lon) or not -87.94 <= lon <= -87.52:
            errors.append("longitude")
        if d is None:
            errors.append("prediction_date")
        if h is not None and not 1 <= h <= 30:
            errors.append("horizon_days")
        assert got[i] == (errors, not errors, 7 if h is None else h)
