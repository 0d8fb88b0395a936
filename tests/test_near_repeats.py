"""Close incidents in crowded places against a comparison of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from gridcast.operators import near_repeats as nr


def crowd(count, types, seed=7):
    """Made-up incidents around one corner within two months."""
    draw = np.random.default_rng(seed)
    return [(i, f"T{i % types}", float(41.88 + a / 111_320), float(-87.63 + b / 83_000), int(t))
            for i, (a, b, t) in enumerate(zip(*draw.uniform(0, 500, (2, count)), draw.uniform(0, 60 * 86_400, count)))]


def incidents(spark, rows):
    return (spark.createDataFrame(rows, "incident_id long, crime_type string, latitude double, longitude double, s long")
            .withColumn("occurred_at", F.expr("timestampadd(SECOND, s, TIMESTAMP_NTZ '2024-01-01 00:00:00')")))


def all_pairs(rows):
    """Per type: incidents, close pairs and incidents in one, by comparing everything."""
    expected = {}
    for kind in {r[1] for r in rows}:
        y, x, s = np.array([r[2:] for r in rows if r[1] == kind]).T
        x, y = x * nr.METRES_PER_DEGREE * np.cos(np.radians(nr.MIDDLE_LATITUDE)), y * nr.METRES_PER_DEGREE
        close = ((x[:, None] - x) ** 2 + (y[:, None] - y) ** 2 <= 200 ** 2) & (np.abs(s[:, None] - s) <= 14 * 86_400)
        np.fill_diagonal(close, False)
        expected[kind] = (len(x), close.sum() // 2, close.any(axis=1).sum())
    return expected


def test_crowded_buckets_lose_and_repeat_no_pair(spark, monkeypatch):
    rows = crowd(900, 3) + [(1000 + i, "T0", 41.88, -87.63, 0) for i in range(60)]
    expected = all_pairs(rows)
    for part in (20, 150, nr.PART):
        monkeypatch.setattr(nr, "PART", part)
        assert {r[0]: tuple(r[1:4]) for r in nr.near_repeats(incidents(spark, rows)).collect()} == expected


def test_a_crowded_bucket_does_not_multiply_incidents_whose_type_is_not_crowded(spark, monkeypatch):
    monkeypatch.setattr(nr, "PART", 100)
    dealt = incidents(spark, crowd(450, 5) + [(i, "crowded", 41.88, -87.63, 0) for i in range(1000, 1250)]).withColumn("bucket", F.lit(1))
    seen = {r["crime_type"]: r["count"] for r in nr._tiles(dealt, ["bucket"]).groupBy("crime_type").count().collect()}
    assert seen == {**{f"T{i}": 90 for i in range(5)}, "crowded": 3 * 250}


def test_pairs_across_the_edges_of_small_buckets_count_once(spark, monkeypatch):
    rows = crowd(700, 2) + [(1000 + i, "rare", 41.88 + i / 1000, -87.63, i * 86_400) for i in range(5)]
    for bucket in (1, 60):
        monkeypatch.setattr(nr, "BUCKET", bucket)
        assert {r[0]: tuple(r[1:4]) for r in nr.near_repeats(incidents(spark, rows)).collect()} == all_pairs(rows)


def test_incidents_without_a_time_are_counted_but_in_no_pair(spark):
    rows = incidents(spark, [(i, "T", 41.88, -87.63, None if i == 2 else 0) for i in range(3)])
    assert [tuple(r) for r in nr.near_repeats(rows).collect()] == [("T", 3, 1, 2, 2 / 3)]
    assert nr.near_repeats(rows.where("false")).collect() == []


def test_many_types_in_one_place_do_not_multiply_incidents(spark, monkeypatch):
    """Only incidents of one type meet, so other types must not make the buckets smaller."""
    dealt, tiles = [], nr._tiles
    monkeypatch.setattr(nr, "_tiles", lambda rows, bucket: dealt.append(rows.count()) or tiles(rows, bucket))
    nr.near_repeats(incidents(spark, crowd(9000, 90))).collect()
    assert dealt[0] < 1.5 * 9000
