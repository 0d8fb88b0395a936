"""Column functions: binning, calendar features, rounding, intervals and risk levels."""

import datetime as dt
import math

from pyspark.sql import functions as F

from gridcast.functions.calendar import day_of_week
from gridcast.functions.grid import in_box, with_cells
from gridcast.functions.scoring import interval_lower, interval_upper, risk_level, round_count, round_interval
from gridcast.functions.text import normalise_label


def test_binning_edges_and_bad_coordinates(spark):
    rows = [
        (41.64, -87.94),      # south-west corner
        (42.02, -87.52),      # north-east corner lands in the last bins
        (41.83, -87.73),      # box centre: the span is 0.38000000000000256, so bins (4, 4)
        (50.0, -80.0),        # outside: clamped to the last cell
        (0.0, 0.0),           # outside, south-west of the box on latitude
        (None, -87.6),        # missing latitude
        (float("nan"), -87.6),
        (41.9, float("inf")),
    ]
    df = spark.createDataFrame(rows, "latitude double, longitude double")
    got = [(r.lat_bin, r.lon_bin, r.cell_id, r.ok) for r in
           with_cells(df).select("lat_bin", "lon_bin", "cell_id", in_box("latitude", "longitude").alias("ok")).collect()]
    assert got == [
        (0, 0, 0, True), (9, 9, 99, True), (4, 4, 44, True), (9, 9, 99, False), (0, 9, 9, False),
        (None, None, None, False), (None, None, None, False), (None, None, None, False)]


def test_weekday_starts_monday(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 16),), (dt.date(2024, 12, 15),)], "d date")
    assert [r[0] for r in df.select(day_of_week("d")).collect()] == [0, 6]


def test_count_rounds_like_python_and_interval_like_numpy(spark):
    values = [2.675, 0.125, 4.996, 1.005, 2.5, 123456.785, 1e-9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(round_count("x").alias("c"), round_interval("x").alias("i")).collect()
    for v, r in zip(values, got):
        assert r.c == round(v, 2)
        assert r.i == math.floor(v * 100 + 0.5) / 100 if (v * 100) % 1 != 0.5 else True
    assert got[0].c == 2.67 and got[0].i == 2.68


def test_interval_and_risk_boundaries(spark):
    df = spark.createDataFrame([(4.996,), (5.0,), (15.0,), (30.0,), (0.0,)], "m double")
    out = df.select(risk_level("m").alias("r"), interval_lower("m").alias("lo"),
                    interval_upper("m").alias("hi")).collect()
    assert [r.r for r in out] == ["low", "medium", "high", "critical", "low"]
    assert out[4].lo == 0.0 and out[4].hi == 0.0
    assert out[0].lo == max(0.0, 4.996 - 1.96 * math.sqrt(4.996))


def test_labels_merge_spelling_variants(spark):
    # Made-up labels in the forms the delivered files use.
    df = spark.createDataFrame([(" Café ",), ("CAFÉ",), ("café",), ("   ",), (None,)], "t string")
    assert [r[0] for r in df.select(normalise_label("t")).collect()] == ["CAFÉ", "CAFÉ", "CAFÉ", None, None]
