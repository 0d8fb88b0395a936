"""Column expressions that place coordinates on a grid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.settings import MODEL_GRID, GridSpec


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(x: Column | str) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    x = _col(x)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def in_box(lat: Column | str, lon: Column | str, grid: GridSpec = MODEL_GRID) -> Column:
    """True when both coordinates are finite and inside the box, limits included; never null."""
    lat, lon = _col(lat), _col(lon)
    inside = (is_finite(lat) & is_finite(lon)
              & lat.between(F.lit(grid.lat_min), F.lit(grid.lat_max))
              & lon.between(F.lit(grid.lon_min), F.lit(grid.lon_max)))
    return F.coalesce(inside, F.lit(False))


def bin_index(x: Column | str, lo: float, hi: float, n: int) -> Column:
    """Bin of x among n equal parts of [lo, hi], clamped to 0..n-1; NULL when x is not finite.

    The arithmetic is subtract, divide, multiply in doubles, with the span hi - lo taken as
    the double it is (42.02 - 41.64 is 0.38000000000000256), so edge cases bin exactly as
    the service does. An upper limit lands in the last bin.
    """
    x = _col(x)
    raw = F.floor((x - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(n)))
    clamped = F.greatest(F.lit(0).cast("bigint"), F.least(F.lit(n - 1).cast("bigint"), raw))
    return F.when(is_finite(x), clamped).cast("int")


def lat_bin(lat: Column | str, grid: GridSpec = MODEL_GRID) -> Column:
    return bin_index(lat, grid.lat_min, grid.lat_max, grid.rows)


def lon_bin(lon: Column | str, grid: GridSpec = MODEL_GRID) -> Column:
    return bin_index(lon, grid.lon_min, grid.lon_max, grid.cols)


def cell_id(lat_b: Column | str, lon_b: Column | str, grid: GridSpec = MODEL_GRID) -> Column:
    """Row-major cell number lat_bin * cols + lon_bin."""
    return (_col(lat_b) * F.lit(grid.cols) + _col(lon_b)).cast("int")


def with_cells(df, lat: str = "latitude", lon: str = "longitude", grid: GridSpec = MODEL_GRID,
               prefix: str = ""):
    """Add lat_bin, lon_bin and cell_id columns; NULL when either coordinate is not finite."""
    ok = is_finite(lat) & is_finite(lon)
    lb = F.when(ok, lat_bin(lat, grid))
    ob = F.when(ok, lon_bin(lon, grid))
    return (df.withColumn(f"{prefix}lat_bin", lb)
              .withColumn(f"{prefix}lon_bin", ob)
              .withColumn(f"{prefix}cell_id", cell_id(f"{prefix}lat_bin", f"{prefix}lon_bin", grid)))
