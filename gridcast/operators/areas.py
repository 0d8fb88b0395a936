"""Areas of the city box: cells that adapt to density, and sums over any rectangle of a raster."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.grid import bin_index, in_box
from gridcast.session import keep
from gridcast.settings import KM_PER_DEGREE, MODEL_GRID, GridSpec


def adaptive_grid(history: DataFrame, max_incidents: int = 500, max_level: int = 12, grid: GridSpec = MODEL_GRID) -> DataFrame:
    """Quarter the box until no cell has more than ``max_incidents``, or is at ``max_level``.

    At level L the box has 2^L x 2^L cells. Incidents are counted once, per cell of the last level;
    shifting a bit off both its numbers gives the cell above, so all levels are sums of that table.
    A cell stands where its parent was split and it wasn't itself, with or without incidents.
    """
    side = 1 << max_level
    finest = (history.where(in_box("latitude", "longitude", grid))
              .groupBy(bin_index("latitude", grid.lat_min, grid.lat_max, side).alias("lat"), bin_index("longitude", grid.lon_min, grid.lon_max, side).alias("lon"))
              .agg(F.count("*").alias("n"), F.coalesce(F.sum("crime_count"), F.lit(0)).alias("crimes")))
    up = F.lit(max_level) - F.col("level")
    above = lambda c: F.call_function("shiftright", F.col(c), up).alias(f"{c}_bin")
    cells = keep(finest.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(max_level))))
                 .groupBy("level", above("lat"), above("lon")).agg(F.sum("n").alias("n_incidents"), F.sum("crimes").alias("crime_count")))
    split = (F.col("n_incidents") > max_incidents) & (F.col("level") < max_level)
    half = F.array(F.lit(0), F.lit(1))
    quarters = (cells.where(split).select((F.col("level") + 1).alias("level"), "lat_bin", "lon_bin", F.explode(half).alias("north"))
                .select("level", (F.col("lat_bin") * 2 + F.col("north")).alias("lat_bin"), "lon_bin", F.explode(half).alias("east"))
                .select("level", "lat_bin", (F.col("lon_bin") * 2 + F.col("east")).alias("lon_bin")))
    whole = history.sparkSession.range(1).select(*[F.lit(0).alias(c) for c in ("level", "lat_bin", "lon_bin")])
    n, crimes = (F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_incidents", "crime_count"))
    return (quarters.union(whole).join(cells, ["level", "lat_bin", "lon_bin"], "left")
            .select("level", "lat_bin", "lon_bin", n, crimes).where(~split))


def summed_area(raster: DataFrame, grid: GridSpec) -> np.ndarray:
    """Sums over all rectangles from the south-western corner, with a row and a column of zeros first.

    A raster has rows x cols cells, whatever the history's length.
    """
    values = np.zeros((grid.rows + 1, grid.cols + 1), np.int64)
    for r in raster.collect():
        values[r["lat_bin"] + 1, r["lon_bin"] + 1] = r["crime_count"]
    return values.cumsum(axis=0).cumsum(axis=1)


def area_sums(areas: DataFrame, raster: DataFrame, grid: GridSpec) -> DataFrame:
    """Offences in each requested area: all raster cells that its square touches, by four lookups."""
    table = F.from_json(F.lit(json.dumps(summed_area(raster, grid).ravel().tolist())), "array<bigint>")
    lat, lon = F.col("center_latitude"), F.col("center_longitude")
    north = F.col("radius_km") / F.lit(KM_PER_DEGREE)
    east = F.col("radius_km") / (F.lit(KM_PER_DEGREE) * F.cos(F.radians(lat)))
    limits = areas.select(
        "request_id", bin_index(lat - north, grid.lat_min, grid.lat_max, grid.rows).alias("lat_from"),
        bin_index(lat + north, grid.lat_min, grid.lat_max, grid.rows).alias("lat_to"),
        bin_index(lon - east, grid.lon_min, grid.lon_max, grid.cols).alias("lon_from"),
        bin_index(lon + east, grid.lon_min, grid.lon_max, grid.cols).alias("lon_to"))
    upto = lambda row, col: F.get(table, row * (grid.cols + 1) + col)
    south, west, top, right = F.col("lat_from"), F.col("lon_from"), F.col("lat_to") + 1, F.col("lon_to") + 1
    return limits.select("*", ((top - south) * (right - west)).alias("n_cells"),
                         (upto(top, right) - upto(south, right) - upto(top, west) + upto(south, west)).alias("crime_count"))
