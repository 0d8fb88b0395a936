"""The history as it was known at the time: monthly retraining replayed, and the share of recent
incidents that are still unreported."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.calendar import day_of_week, month, month_text
from gridcast.functions.scoring import poisson_deviance_term, poisson_rate
from gridcast.operators import history as hist
from gridcast.operators.fit import AllZeroTarget, fit_compressed
from gridcast.plans.models import COEF_SCHEMA, training_table
from gridcast.session import checkpoint_root
from gridcast.settings import DEFAULT_HOUR, FEATURES, MODEL_GRID, WEIGHT_COLUMNS, GridSpec
from gridcast.sources.tables import read_table

COUNTED_COLUMNS = ["occurred_at", "latitude", "longitude", "crime_count"]
FIT_SCHEMA = "known_at int, n_train long, " + ", ".join(f"{c} double" for c in COEF_SCHEMA.names)
BACKTEST_SCHEMA = ("month string, n_train long, n_test long, mean_observed double, mean_predicted double, "
                   "mae double, deviance double")


def month_number(day: Column | str) -> Column:
    """Calendar months counted through the years, so that neighbours differ by 1."""
    return (F.year(day) * 12 + F.month(day) - 1).cast("int")


def _first_day(number: Column | str) -> Column:
    n = F.col(number) if isinstance(number, str) else number
    return F.make_date((n / 12).cast("int"), (n % 12 + 1).cast("int"), F.lit(1))


def known_days(raw: DataFrame, first: int, last: int, grid: GridSpec = MODEL_GRID) -> DataFrame:
    """The training table of every month from ``first`` to ``last`` as its first day found it, with
    days of equal features merged: n days and sy offences for each known_at and feature vector.

    A version of an incident is the known one from the month after its delivery until a newer one
    replaces it. Versions are summed by that stretch of months before they are repeated for each
    month in it, so that the history is read once and shuffled once whatever the number of months.
    """
    delivered = raw.withColumn("since", F.greatest(month_number("updated_at") + 1, F.lit(first)))
    versions = (delivered.where(F.col("since") <= last).groupBy("incident_id", "since")
                .agg(F.max(hist.version_key(COUNTED_COLUMNS)).alias("v")))
    newer = F.lead("since", 1, last + 1).over(Window.partitionBy("incident_id").orderBy("since"))
    placed = hist.located(versions.select("since", newer.alias("until"), *[f"v.{c}" for c in COUNTED_COLUMNS]), grid)
    # An incident counts once its month of occurrence is over.
    placed = placed.withColumn("since", F.greatest("since", month_number("incident_date") + 1))
    cell = ["lat_bin", "lon_bin", "day_of_week", "month"]
    stretches = (placed.where(F.col("since") < F.col("until"))
                 .withColumn("day_of_week", day_of_week("incident_date")).withColumn("month", month("incident_date"))
                 .groupBy("since", "until", *cell)
                 .agg(F.sum("crime_count").alias("sy"), F.min("incident_date").alias("first_date")))
    sums = (stretches.select(F.explode(F.sequence("since", F.col("until") - 1)).alias("known_at"), *cell, "sy",
                             "first_date")
            .groupBy("known_at", *cell).agg(F.sum("sy").alias("sy"), F.min("first_date").alias("first_date"))
            .checkpoint())
    spans = sums.groupBy("known_at").agg(F.min("first_date").alias("first_date"))
    days = spans.select("known_at", F.explode(F.sequence("first_date", F.date_sub(_first_day("known_at"), 1))).alias("day"))
    frame = (days.groupBy("known_at", day_of_week("day").alias("day_of_week"), month("day").alias("month"))
             .agg(F.count(F.lit(1)).alias("n"))
             .withColumn("lat_bin", F.explode(F.sequence(F.lit(0), F.lit(grid.rows - 1))))
             .withColumn("lon_bin", F.explode(F.sequence(F.lit(0), F.lit(grid.cols - 1)))))
    return (frame.join(sums.drop("first_date"), ["known_at", *cell], "left")
            .select("known_at", *[F.col(c).cast("double").alias(c) for c in cell],
                    F.lit(float(DEFAULT_HOUR)).alias("hour"), F.col("n").cast("double").alias("n"),
                    F.coalesce(F.col("sy"), F.lit(0)).cast("double").alias("sy")))


def monthly_retrain_backtest(spark: SparkSession, tables_dir: str, first_month: str = "2024-01",
                             alpha: float = 1.0) -> DataFrame:
    """Error of each month's forecasts by the model that its first day would have trained.

    The model of a month knows only versions of incidents delivered before that month; it is
    measured on the counts as they were finally recorded. A month before which no offence was
    known has no row. Each month's fit runs in its own task on at most one row per cell, weekday
    and month of the year.
    """
    final = training_table(spark, tables_dir).withColumn("known_at", month_number("incident_date"))
    last = final.agg(F.max("known_at")).first()[0]
    year, number = map(int, first_month.split("-"))
    first = year * 12 + number - 1
    if last is None or last < first:
        return spark.createDataFrame([], BACKTEST_SCHEMA)

    def fit_month(rows: pd.DataFrame) -> pd.DataFrame:
        try:
            fit = fit_compressed(rows, alpha)
        except AllZeroTarget:
            return pd.DataFrame(columns=["known_at", "n_train", *COEF_SCHEMA.names])
        return pd.DataFrame([{"known_at": rows["known_at"].iloc[0], "n_train": fit.n_rows, **fit.coefficients()}])

    fits = (known_days(read_table(spark, tables_dir, "incidents"), first, last)
            .groupBy("known_at").applyInPandas(fit_month, FIT_SCHEMA))
    rate = poisson_rate(F.col("intercept"), [F.col(w) for w in WEIGHT_COLUMNS], FEATURES)
    y = F.col("crime_count").cast("double")
    return (final.join(fits, "known_at").withColumn("rate", rate)
            .groupBy(month_text("incident_date").alias("month"), "n_train")
            .agg(F.count(F.lit(1)).alias("n_test"), F.avg(y).alias("mean_observed"),
                 F.avg("rate").alias("mean_predicted"), F.avg(F.abs(y - F.col("rate"))).alias("mae"),
                 F.avg(poisson_deviance_term("crime_count", "rate")).alias("deviance")))


def reporting_nowcast_job(spark: SparkSession, tables_dir: str, as_of: str = "2025-06") -> DataFrame:
    """Incidents of each month reported by the end of ``as_of``, and how many to expect in the end.

    Older months show by how much the reports of a month grow from one month of age to the next
    (the chain-ladder method); a recent month is scaled up by the growth still ahead of it. Only
    first deliveries count, so repeats and corrections change nothing. All steps after the first
    aggregation work on one row per month and delay.
    """
    checkpoint_root(spark)
    year, number = map(int, as_of.split("-"))
    now = year * 12 + number - 1
    first = (read_table(spark, tables_dir, "incidents").groupBy("incident_id")
             .agg(F.min(F.struct("updated_at", "occurred_at")).alias("v"))
             .select(month_number("v.occurred_at").alias("m"), month_number("v.updated_at").alias("reported")))
    delays = (first.where((F.col("m") <= now) & (F.col("reported") <= now))
              .groupBy("m", F.greatest(F.col("reported") - F.col("m"), F.lit(0)).alias("age"))
              .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    months = delays.groupBy("m").agg(F.sum("n").alias("n_reported"))
    ages = months.select("m", F.explode(F.sequence(F.lit(0), F.lit(now) - F.col("m"))).alias("age"))
    by_age = Window.partitionBy("m").orderBy("age")
    reached = (ages.join(delays, ["m", "age"], "left")
               .withColumn("reached", F.coalesce(F.sum("n").over(by_age), F.lit(0)))
               .withColumn("before", F.lag("reached").over(by_age)))
    growth = (reached.where(F.col("age") > 0).groupBy("age")
              .agg(F.sum("reached").alias("reached"), F.sum("before").alias("before"))
              .select("age", F.when(F.col("before") > 0, F.col("reached") / F.col("before")).otherwise(1.0).alias("f")))
    ahead = (growth.select("f", F.explode(F.sequence(F.lit(0), F.col("age") - 1)).alias("age"))
             .groupBy("age").agg(F.product("f").alias("f")))
    expected = F.col("n_reported") * F.coalesce("f", F.lit(1.0))
    return (months.withColumn("age", F.lit(now) - F.col("m")).join(ahead, "age", "left")
            .select(month_text(_first_day("m")).alias("month"), "n_reported", expected.alias("n_expected"),
                    (F.col("n_reported") / expected).alias("completeness")))


# ---- reference SQL (DuckDB) of what the nowcast returns ------------------------------

REPORTING_NOWCAST_SQL = """WITH deliveries AS (
  SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY updated_at, occurred_at) AS r FROM incidents),
known AS (SELECT datediff('month', occurred_at, TIMESTAMP '2025-06-01') AS age,
            greatest(datediff('month', occurred_at, updated_at), 0) AS delay, count(*) AS n
          FROM deliveries
          WHERE r = 1 AND occurred_at < TIMESTAMP '2025-07-01' AND updated_at < TIMESTAMP '2025-07-01' GROUP BY ALL),
months AS (SELECT age, sum(n) AS n FROM known GROUP BY age),
reached AS (SELECT m.age, k.k, COALESCE(sum(known.n), 0) AS n
            FROM months m JOIN range(0, 10000) AS k(k) ON k.k <= m.age
            LEFT JOIN known ON known.age = m.age AND known.delay <= k.k GROUP BY ALL),
growth AS (SELECT b.k, CASE WHEN sum(a.n) = 0 THEN 1 ELSE sum(b.n) / sum(a.n) END AS f
           FROM reached a JOIN reached b ON a.age = b.age AND b.k = a.k + 1 GROUP BY b.k)
SELECT strftime(DATE '2025-06-01' - to_months(CAST(m.age AS INTEGER)), '%Y-%m') AS month,
  CAST(m.n AS BIGINT) AS n_reported, m.n * COALESCE(product(f), 1) AS n_expected, 1 / COALESCE(product(f), 1) AS completeness
FROM months m LEFT JOIN growth g ON g.k > m.age GROUP BY m.age, m.n"""
