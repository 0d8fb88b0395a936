"""Models trained on other views of the history: with their own uncertainty, by hour, and sparse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.calendar import day_of_week, month
from gridcast.functions.scoring import interval_lower, interval_upper
from gridcast.operators.features import CATEGORICAL, NUMERIC, fit_vocabularies
from gridcast.operators.fit import fit_poisson, fit_sums
from gridcast.operators.forecast import score_area
from gridcast.operators.history import current_history, located, training_counts
from gridcast.operators.requests import validate_areas
from gridcast.operators.sparse import fit_sparse
from gridcast.operators.uncertainty import bootstrap_fits, rate_deviation
from gridcast.plans.history import feature_rows
from gridcast.plans.models import DEFAULT_CUT, _split, fit_rate, training_table
from gridcast.session import keep, work_path
from gridcast.settings import FEATURES, Z_95
from gridcast.sources.registry import load_model, register_fit
from gridcast.sources.tables import read_path, read_table


def interval_backtest(counts: DataFrame, cut_date: str = DEFAULT_CUT, alpha: float = 1.0) -> DataFrame:
    """Later cell-days with the service's interval and one that adds the fit's own uncertainty."""
    train, later = _split(counts, cut_date)
    rate = fit_rate(fit_poisson(train, alpha=alpha))
    fits = bootstrap_fits(train, alpha)
    # Cell-days of equal features have equal rates: few are different.
    rates = keep(later.select(*FEATURES).distinct().withColumn("rate", rate).withColumn("rate_sd", rate_deviation(fits)))
    wide = F.lit(Z_95) * F.sqrt(F.col("rate") + F.col("rate_sd") * F.col("rate_sd"))
    return later.join(rates, list(FEATURES)).select(
        "cell_id", "incident_date", "crime_count", "rate", "rate_sd", interval_lower("rate").alias("lower"), interval_upper("rate").alias("upper"),
        F.greatest(F.lit(0.0), F.col("rate") - wide).alias("full_lower"), (F.col("rate") + wide).alias("full_upper"))


def interval_shares(rows: DataFrame) -> DataFrame:
    """The share of recorded counts that lie in each of the two intervals of ``interval_backtest``."""
    share = lambda low, high: F.avg(F.col("crime_count").between(F.col(low), F.col(high)).cast("double"))
    return rows.agg(F.count("*").alias("n_rows"), share("lower", "upper").alias("coverage"), share("full_lower", "full_upper").alias("full_coverage"))


def interval_backtest_job(spark: SparkSession, tables_dir: str, cut_date: str = DEFAULT_CUT, alpha: float = 1.0) -> DataFrame:
    return interval_backtest(training_table(spark, tables_dir), cut_date, alpha)


def sparse_feature_fit(spark: SparkSession, tables_dir: str, alpha: float = 0.001) -> DataFrame:
    """Weights of the one-hot incident features for the offence count, useless ones exactly 0."""
    rows = keep(feature_rows(spark, tables_dir))
    vocabularies = fit_vocabularies(rows)
    weights = fit_sparse(rows, {c: vocabularies.values[c] for c in CATEGORICAL}, list(NUMERIC), alpha=alpha)
    return spark.createDataFrame(weights, "feature string, weight double")


def hourly_sums(counts: DataFrame, history: DataFrame) -> DataFrame:
    """Training rows of every cell, day and hour, as row count and target sum per feature vector.

    The target is 24 times the hour's offences, so that rates stay daily. Hours without offences
    count as well; they follow from the number of days and need no rows of their own.
    """
    place = ["lat_bin", "lon_bin", "day_of_week", "month"]
    days = counts.groupBy(*place).agg(F.count("*").cast("double").alias("n")).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    hourly = (located(history).groupBy("lat_bin", "lon_bin", day_of_week("incident_date").alias("day_of_week"), month("incident_date").alias("month"),
                                       F.hour("occurred_at").alias("hour"))
              .agg((F.sum("crime_count") * 24).cast("double").alias("sy")))
    return (days.join(hourly, list(FEATURES), "left")
            .select(*[F.col(c).cast("double").alias(c) for c in FEATURES], "n", F.coalesce("sy", F.lit(0.0)).alias("sy")))


def hourly_area_forecast_job(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """Area forecasts for the requested hour, by a model trained on history by hour.

    The fitted model is registered in a folder of its own before it scores.
    """
    history = keep(current_history(read_table(spark, tables_dir, "incidents"), columns=["occurred_at", "latitude", "longitude", "crime_count"]))
    fit = fit_sums(hourly_sums(training_counts(history), history), [alpha])[0]
    path = work_path(spark, "hourly-model")
    register_fit(spark, fit, path, "hourly", "poisson_hourly_v1")
    areas = validate_areas(read_table(spark, tables_dir, "area_requests")).where("is_valid")
    return score_area(areas, load_model(read_path(spark, path, "model_registry"), "hourly"), keep_rate=True)
