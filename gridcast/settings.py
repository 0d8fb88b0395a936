"""Fixed values of the forecasting service and the grid it works on.

Every function that uses one of these takes it as a parameter with this default, so a
deployment for another city or grid changes arguments, not code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

# City box, inclusive limits in degrees.
LAT_MIN = 41.64
LAT_MAX = 42.02
LON_MIN = -87.94
LON_MAX = -87.52

# The model's grid is 10 rows (south to north) by 10 columns (west to east).
MODEL_GRID_ROWS = 10
MODEL_GRID_COLS = 10

# Rasters of history use a finer 50 x 50 grid.
RASTER_RESOLUTION = 50

# Request limits, inclusive, and defaults for absent fields.
HORIZON_MIN = 1
HORIZON_MAX = 30
DEFAULT_HORIZON = 7
RESOLUTION_MIN = 5
RESOLUTION_MAX = 50
DEFAULT_RESOLUTION = 10
MAX_BATCH = 100

# Risk levels by expected count: below 5 low, below 15 medium, below 30 high, else critical.
RISK_THRESHOLDS = ((5.0, "low"), (15.0, "medium"), (30.0, "high"))
RISK_TOP = "critical"

# Two-sided 95% normal quantile used for the interval m +/- z * sqrt(m).
Z_95 = 1.96

# Point forecasts score the hour of noon.
DEFAULT_HOUR = 12

# Kilometres per degree of latitude, for lattices around a centre.
KM_PER_DEGREE = 111.32

# Model features, in the order the coefficients are stored.
FEATURES = ("lat_bin", "lon_bin", "day_of_week", "month", "hour")
WEIGHT_COLUMNS = tuple(f"w_{name}" for name in FEATURES)

# Without a saved model the service uses a constant daily rate of 5.
BASELINE_VERSION = "baseline_v1"
BASELINE_NAME = "PoissonRegressor"
BASELINE_TYPE = "baseline"
# The service's exp gives slightly less than 5 for ln 5, so a day's forecast is low there; Spark's
# gives exactly 5, which would be medium, hence the next smaller intercept.
BASELINE_INTERCEPT = math.nextafter(math.log(5.0), 0.0)
UNKNOWN_VERSION = "unknown"
DEFAULT_MODEL_ID = "mdl-1007"

# Routes the service serves.
POINT_ROUTES = ("/api/v1/predictions/", "/api/v1/predictions")
BATCH_ROUTE = "/api/v1/predictions/batch"
GRID_ROUTE = "/api/v1/predictions/grid"


@dataclass(frozen=True)
class GridSpec:
    """A box cut into rows x cols equal-degree cells; row 0 is south, column 0 west."""

    lat_min: float = LAT_MIN
    lat_max: float = LAT_MAX
    lon_min: float = LON_MIN
    lon_max: float = LON_MAX
    rows: int = MODEL_GRID_ROWS
    cols: int = MODEL_GRID_COLS

    def with_resolution(self, rows: int, cols: int | None = None) -> "GridSpec":
        return GridSpec(self.lat_min, self.lat_max, self.lon_min, self.lon_max,
                        rows, rows if cols is None else cols)


MODEL_GRID = GridSpec()
RASTER_GRID = MODEL_GRID.with_resolution(RASTER_RESOLUTION)
