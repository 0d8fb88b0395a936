"""Forecasts: points, batches, whole grids and lattices around a centre.

Each forecast is per-row arithmetic on literal coefficients, so scoring never shuffles:

    bin the place -> calendar features -> rate exp(b0 + w.x) -> x horizon
                  -> 95% interval (points) -> risk level -> rounding
"""

from __future__ import annotations



from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.calendar import day_of_week, month, noon
from gridcast.functions.grid import bin_index, in_box, with_cells
from gridcast.functions.scoring import (interval_lower, interval_upper, poisson_rate, risk_level,
                                        round_count, round_interval)
from gridcast.settings import FEATURES, KM_PER_DEGREE, MODEL_GRID, WEIGHT_COLUMNS, GridSpec
from gridcast.sources.registry import ScoringModel

POINT_COLUMNS = ["latitude", "longitude", "cell_id", "prediction_date", "predicted_count",
                 "confidence_lower", "confidence_upper", "risk_level"]


def model_rate(model: ScoringModel, features=FEATURES):
    return poisson_rate(model.intercept, model.weights, features)


def with_calendar(df: DataFrame, date: str = "prediction_date") -> DataFrame:
    return (df.withColumn("day_of_week", day_of_week(date))
              .withColumn("month", month(date))
              .withColumn("hour", noon()))


def calendar_features(requests: DataFrame, grid: GridSpec = MODEL_GRID) -> DataFrame:
    """The five model features of requests that have a finite place and a date."""
    usable = requests.where(F.col("prediction_date").isNotNull())
    return (with_calendar(with_cells(usable, grid=grid))
            .where(F.col("cell_id").isNotNull())
            .select("request_id", "lat_bin", "lon_bin", "day_of_week", "month", "hour"))


def score_points(valid: DataFrame, model: ScoringModel, grid: GridSpec = MODEL_GRID,
                 keep_rate: bool = False) -> DataFrame:
    """Forecast each valid request: count over the horizon, its 95% interval and risk level.

    Expects latitude, longitude, prediction_date and an effective horizon_days. The interval
    and the risk level use the unrounded count m; the count rounds like a Python float and
    the interval ends like NumPy floats.
    """
    scored = (with_calendar(with_cells(valid, grid=grid))
              .withColumn("rate", model_rate(model))
              .withColumn("m", F.col("rate") * F.col("horizon_days").cast("double")))
    out = (scored
           .withColumn("predicted_count", round_count("m"))
           .withColumn("confidence_lower", round_interval(interval_lower("m")))
           .withColumn("confidence_upper", round_interval(interval_upper("m")))
           .withColumn("risk_level", risk_level("m"))
           .withColumn("model_version", F.lit(model.model_version)))
    return out if keep_rate else out.drop("rate")


def score_horizon_days(valid: DataFrame, model: ScoringModel, grid: GridSpec = MODEL_GRID) -> DataFrame:
    """A row for each day of each request's horizon, scored by that day's own weekday and month.

    ``days_total`` sums a request's days and ``service_total`` is the first day's rate times the
    horizon, which is what a point forecast returns. A horizon has 30 days at most, so its days
    are an array within the row and nothing is shuffled.
    """
    def score(day):
        dated = {"day_of_week": day_of_week(day), "month": month(day), "hour": noon()}
        return F.struct(day.alias("forecast_date"),
                        model_rate(model, [dated.get(f, f) for f in FEATURES]).alias("day_count"))

    dates = F.sequence("prediction_date", F.date_add("prediction_date", F.col("horizon_days") - 1))
    scored = with_cells(valid, grid=grid).withColumn("days", F.transform(dates, score))
    totals = scored.select(
        "request_id", "cell_id", "days",
        F.aggregate("days", F.lit(0.0), lambda total, day: total + day["day_count"]).alias("days_total"),
        (F.col("days")[0]["day_count"] * F.col("horizon_days")).alias("service_total"))
    return (totals.select("*", F.inline("days"))
            .select("request_id", "forecast_date", "cell_id", "day_count", "days_total", "service_total",
                    (F.col("service_total") / F.col("days_total")).alias("cost_ratio")))


def stamp(df: DataFrame, as_of) -> DataFrame:
    """Add prediction_timestamp: the run's as-of time, fixed so reruns give the same output."""
    return df.withColumn("prediction_timestamp", F.lit(as_of).cast("timestamp_ntz"))


def _partitions(df: DataFrame) -> int:
    """The session's shuffle partitions; given as a number, they aren't merged again."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def grid_cells_for(requests: DataFrame) -> DataFrame:
    """Every (lat_bin, lon_bin) of each valid grid request's N x N grid.

    Date features are computed once per request, before the expansion. Requests are spread over
    the session's shuffle partitions first, as a small file of them would expand in one task.
    """
    seq = F.sequence(F.lit(0), F.col("grid_resolution") - 1)
    return (with_calendar(requests).repartition(_partitions(requests), "request_id")
            .withColumn("lat_bin", F.explode(seq))
            .withColumn("lon_bin", F.explode(seq)))


def score_grid(valid_grids: DataFrame, model: ScoringModel) -> DataFrame:
    """Count and risk level per cell; bins enter the model as they are, whatever N is."""
    cells = grid_cells_for(valid_grids)
    m = model_rate(model) * F.col("horizon_days").cast("double")
    return (cells.withColumn("m", m)
                 .select("request_id", "lat_bin", "lon_bin", "prediction_date", "horizon_days",
                         "grid_resolution", round_count("m").alias("predicted_count"),
                         risk_level("m").alias("risk_level"),
                         F.lit(model.model_version).alias("model_version"), "m"))


def score_grid_rescaled(valid_grids: DataFrame, model: ScoringModel,
                        grid: GridSpec = MODEL_GRID) -> DataFrame:
    """Score each N x N cell at its centre on the model's grid, scaled by (rows*cols)/N^2,
    so every resolution agrees with point forecasts of the same place."""
    cells = grid_cells_for(valid_grids)
    n = F.col("grid_resolution").cast("double")
    c_lat = F.lit(grid.lat_min) + (F.col("lat_bin") + F.lit(0.5)) * F.lit(grid.lat_max - grid.lat_min) / n
    c_lon = F.lit(grid.lon_min) + (F.col("lon_bin") + F.lit(0.5)) * F.lit(grid.lon_max - grid.lon_min) / n
    feats = [bin_index(c_lat, grid.lat_min, grid.lat_max, grid.rows),
             bin_index(c_lon, grid.lon_min, grid.lon_max, grid.cols),
             "day_of_week", "month", "hour"]
    m = (model_rate(model, feats) * F.col("horizon_days").cast("double")
         * F.lit(float(grid.rows * grid.cols)) / (n * n))
    return (cells.withColumn("m", m)
                 .select("request_id", "lat_bin", "lon_bin", round_count("m").alias("predicted_count"),
                         risk_level("m").alias("risk_level")))


def grid_matrix(cells: DataFrame, grid: GridSpec = MODEL_GRID) -> DataFrame:
    """Pack each request's cells into grid[lat_bin][lon_bin] and risk_grid with bounds.

    One aggregation per request gathers its N^2 <= 2,500 cells in row-major order; the
    nested arrays are then cut out of that list by index.
    """
    packed = cells.groupBy("request_id", "prediction_date", "horizon_days", "grid_resolution",
                           "model_version").agg(
        F.array_sort(F.collect_list(F.struct("lat_bin", "lon_bin", "predicted_count", "risk_level")))
         .alias("cells"))
    n = F.col("grid_resolution")
    rows = F.sequence(F.lit(0), n - 1)

    def nested(field):
        return F.transform(rows, lambda a: F.transform(
            rows, lambda b: F.element_at(F.col("cells"), a * n + b + 1)[field]))

    bounds = F.struct(F.lit(grid.lat_min).alias("lat_min"), F.lit(grid.lat_max).alias("lat_max"),
                      F.lit(grid.lon_min).alias("lon_min"), F.lit(grid.lon_max).alias("lon_max"))
    return packed.select("request_id", nested("predicted_count").alias("grid"),
                         nested("risk_level").alias("risk_grid"), "prediction_date", "horizon_days",
                         "grid_resolution", bounds.alias("bounds"), "model_version")


def lattice_points(valid_areas: DataFrame, grid: GridSpec = MODEL_GRID) -> DataFrame:
    """Points of each n x n lattice around its centre, those outside the box dropped.

    Offsets are ((2i + 1)/n - 1) * radius_km on each axis, in degrees by 111.32 km per degree
    of latitude and 111.32 cos(latitude) per degree of longitude. The rows of a lattice are
    spread over the cluster before its columns are generated, so one huge lattice does not
    land in a single task.
    """
    n = F.col("grid_size")
    rows = (valid_areas.withColumn("i", F.explode(F.sequence(F.lit(0), n - 1)))
            .repartition(_partitions(valid_areas), "request_id", "i"))
    pts = rows.withColumn("j", F.explode(F.sequence(F.lit(0), n - 1)))
    nd = n.cast("double")
    lat = F.col("center_latitude") + ((F.lit(2.0) * F.col("i") + F.lit(1.0)) / nd - F.lit(1.0)) \
        * F.col("radius_km") / F.lit(KM_PER_DEGREE)
    lon = F.col("center_longitude") + ((F.lit(2.0) * F.col("j") + F.lit(1.0)) / nd - F.lit(1.0)) \
        * F.col("radius_km") / (F.lit(KM_PER_DEGREE) * F.cos(F.radians("center_latitude")))
    return (pts.withColumn("latitude", lat).withColumn("longitude", lon)
               .where(in_box("latitude", "longitude", grid)))


def score_area(valid_areas: DataFrame, model: ScoringModel, grid: GridSpec = MODEL_GRID, keep_rate: bool = False) -> DataFrame:
    """One-day rate and risk level at each lattice point for the request's hour, weekday, month."""
    pts = with_cells(lattice_points(valid_areas, grid), grid=grid)
    rate = model_rate(model, ["lat_bin", "lon_bin", "day_of_week", "month", "hour"])
    out = (pts.withColumn("rate", rate)
              .select("request_id", "i", "j", "latitude", "longitude", "cell_id", "rate",
                      round_count("rate").alias("predicted_count"), risk_level("rate").alias("risk_level")))
    return out if keep_rate else out.drop("rate")


def score_with_models(features: DataFrame, models_array, features_cols=FEATURES) -> DataFrame:
    """Score every row with every model of an inlined model array (one row per pair)."""
    exploded = features.withColumn("mdl", F.explode(models_array))
    rate = poisson_rate(F.col("mdl.intercept"), [F.col(f"mdl.{w}") for w in WEIGHT_COLUMNS], features_cols)
    return (exploded.withColumn("rate", rate)
                    .withColumn("model_id", F.col("mdl.model_id"))
                    .withColumn("model_version", F.col("mdl.model_version"))
                    .drop("mdl"))


def top_cells(cells: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-forecast cells of each grid, ties to the smaller lat_bin then lon_bin.

    A grid has at most 2,500 cells, so the per-request ranking is bounded.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("request_id").orderBy(F.col("m").desc(), "lat_bin", "lon_bin")
    return (cells.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                 .select("request_id", F.col("rank").cast("int"), "lat_bin", "lon_bin",
                         "predicted_count", "risk_level"))


def risk_counts(cells: DataFrame) -> DataFrame:
    """Cells per risk level and the total rounded count of each grid."""
    def n(level):
        return F.sum(F.when(F.col("risk_level") == level, 1).otherwise(0)).cast("int").alias(f"n_{level}")
    return cells.groupBy("request_id").agg(n("low"), n("medium"), n("high"), n("critical"),
                                           F.sum("predicted_count").alias("total_predicted"))


