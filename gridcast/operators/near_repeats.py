"""Near repeats: incidents of one type that follow each other closely in space and time.

The incidents of a type are dealt to buckets of space and time, wide enough that few lie near an
edge. Those that do are also copied to the next bucket on that axis, so that a close pair meets in
the later of its two buckets on every axis, and is counted only there. A crowded bucket is split into
parts that are compared two by two. A task returns how many partners each incident has there, never
the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import keep

#: Incidents of one type meant for a bucket, and the most on either side of a comparison.
BUCKET, PART = 4000, 32_768
#: Incidents meant for a task, and those compared at once on either side.
TASK, ROWS, COLUMNS = 200_000, 128, 4096
METRES_PER_DEGREE = 111_320.0
#: Middle latitude of the city box, at which a degree of longitude is measured.
MIDDLE_LATITUDE = 41.83
DAY = 86_400_000_000


def _edges(spread: list[float], reach: list[float], count: float) -> list[float]:
    """Edges of the buckets: equal multiples of the reach, at least twice, for BUCKET incidents each."""
    smallest = math.prod(max(s / r, 1.0) for s, r in zip(spread, reach))
    return [r * max(2.0, (smallest * BUCKET / max(count, 1)) ** (1 / 3)) for r in reach]


def _partners(metres: float, micros: int):
    """Number of partners of each incident of a bucket's part among those of another part."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows["low"].iat[0], rows["high"].iat[0]
        rows = rows.sort_values("at", ignore_index=True)
        x, y, at, copied, part = (rows[c].to_numpy() for c in ("x", "y", "at", "copied", "part"))
        count = np.zeros(len(rows), np.int64)
        a, b = (np.flatnonzero(part == p) for p in (low, high))
        for one in (a[i:i + ROWS] for i in range(0, len(a), ROWS)):
            # Both sides ascend by time, so only a stretch of the other can be close.
            first, last = np.searchsorted(at[b], at[one[0]] - micros), np.searchsorted(at[b], at[one[-1]] + micros, side="right")
            if low == high:
                first = max(first, np.searchsorted(b, one[0]))
            for near in (b[j:min(j + COLUMNS, last)] for j in range(first, last, COLUMNS)):
                close = ((x[one, None] - x[near]) ** 2 + (y[one, None] - y[near]) ** 2 <= metres ** 2)
                close &= (np.abs(at[one, None] - at[near]) <= micros) & (copied[one, None] & copied[near] == 0)
                if low == high:
                    close &= one[:, None] < near
                count[one] += close.sum(axis=1)
                count[near] += close.sum(axis=0)
        found = count > 0
        return pd.DataFrame({"crime_type": rows["crime_type"][found], "incident_id": rows["incident_id"][found], "partners": count[found]})
    return run


def _tiles(dealt: DataFrame, bucket: list[str]) -> DataFrame:
    """``dealt`` with the comparison that each incident takes part in: once, unless its type crowds the bucket."""
    # Each row stands for more than PART incidents, so that a billion of them make some 30,000 rows.
    crowded = dealt.groupBy(*bucket, "crime_type").agg(F.ceil(F.count("*") / PART).alias("parts")).where("parts > 1")
    return (dealt.join(F.broadcast(crowded), [*bucket, "crime_type"], "left")
            .withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.pmod(F.xxhash64("incident_id"), "parts"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other"))


def near_repeats(incidents: DataFrame, max_metres: float = 200.0, max_days: float = 14.0) -> DataFrame:
    """Per crime type: incidents, close pairs, incidents in a close pair, and their share.

    Two incidents are close if their straight-line distance is at most ``max_metres`` and their
    times of occurrence differ by at most ``max_days``. Expects one row per incident_id with a
    finite place and a crime type.
    """
    placed = keep(incidents.select(
        "incident_id", "crime_type", (F.col("latitude") * METRES_PER_DEGREE).alias("y"),
        (F.col("longitude") * (METRES_PER_DEGREE * math.cos(math.radians(MIDDLE_LATITUDE)))).alias("x"),
        F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', occurred_at)").alias("at")))
    axes, reach = ("x", "y", "at"), (max_metres, max_metres, max_days * DAY)
    per_type = keep(placed.groupBy("crime_type").agg(
        F.count("*").alias("n_incidents"), *[F.min(c).alias(f"first_{c}") for c in axes], *[F.max(c).alias(f"last_{c}") for c in axes]))
    n = F.col("n_incidents").cast("double")
    # An incident meets only its own type, so the buckets are made for the size of the type it has on average.
    known = per_type.agg(F.sum("n_incidents").alias("n"), (F.sum(n * n) / F.sum(n)).alias("company"),
                         *[(F.max(f"last_{c}") - F.min(f"first_{c}")).cast("double").alias(c) for c in axes]).first()
    edges = _edges([known[c] or 0.0 for c in axes], reach, known["company"] or 0.0)
    dealt, bucket = placed.withColumn("copied", F.lit(0)), [f"{c}_bucket" for c in axes]
    for i, (c, r, e) in enumerate(zip(axes, reach, edges)):
        own, last = F.floor(F.col(c) / e), F.floor((F.col(c) + r * (1 + 1e-9)) / e)
        dealt = (dealt.withColumn(f"{c}_bucket", F.explode(F.sequence(own, last)))
                 # One bit for each axis on which this is a copy.
                 .withColumn("copied", F.col("copied") + F.when(F.col(f"{c}_bucket") > own, 1 << i).otherwise(0)))
    keys = [*bucket, "crime_type", "low", "high"]
    found = (_tiles(dealt, bucket).repartition(max(8, math.ceil((known["n"] or 0) / TASK)), *keys).groupBy(*keys)
             .applyInPandas(_partners(max_metres, int(max_days * DAY)), "crime_type string, incident_id long, partners long")
             .groupBy("crime_type", "incident_id").agg(F.sum("partners").alias("partners"))
             .groupBy("crime_type").agg(F.count("*").alias("involved"), (F.sum("partners") / 2).cast("long").alias("pairs")))
    involved = F.coalesce("involved", F.lit(0))
    return per_type.join(found, "crime_type", "left").select(
        "crime_type", "n_incidents", F.coalesce("pairs", F.lit(0)).alias("n_pairs"), involved.alias("n_involved"),
        (involved / F.col("n_incidents")).alias("involved_share"))
