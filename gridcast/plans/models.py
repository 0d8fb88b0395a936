"""Model fitting and evaluation queries: training, penalty choice, back-tests, calibration,
drift, comparison of registered models, and forecasts against what happened."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType, StructField,
                               StructType)

from gridcast.plans import sql_text as _q
from gridcast.functions.scoring import (interval_lower, interval_upper, poisson_deviance_term, poisson_rate,
                                        risk_level)
from gridcast.operators import forecast as fc
from gridcast.operators import history as hist
from gridcast.operators.fit import AllZeroTarget, PoissonFit, fit_poisson, fit_poisson_path, NotConverged
from gridcast.operators.requests import single_requests, validate_points
from gridcast.plans.common import DEFAULT_AS_OF, registry, requests
from gridcast.session import checkpoint_root, work_path
from gridcast.settings import DEFAULT_MODEL_ID, FEATURES, MODEL_GRID, WEIGHT_COLUMNS
from gridcast.sources import registry as reg
from gridcast.sources.tables import read_table

DEFAULT_CUT = "2025-01-01"
DEFAULT_TRAINED_VERSION = "poisson_v1"
ALPHAS = (0.01, 0.1, 1.0, 10.0, 100.0)

COEF_SCHEMA = StructType([StructField(c, DoubleType()) for c in ("intercept", *WEIGHT_COLUMNS)])


def training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training counts, checkpointed to the shared folder: every fit step and every
    evaluation re-reads this small table instead of re-aggregating the whole history."""
    checkpoint_root(spark)
    cur = hist.current_history(read_table(spark, tables_dir, "incidents"),
                               columns=["occurred_at", "latitude", "longitude", "crime_count"])
    return hist.training_counts(cur, MODEL_GRID).checkpoint(eager=True)


def fit_rate(fit: PoissonFit, features=FEATURES):
    return poisson_rate(fit.intercept, [fit.weights[f] for f in FEATURES], features)


def _coef_row(fit: PoissonFit) -> tuple:
    return (fit.intercept, *[fit.weights[f] for f in FEATURES])


def model_training_job(spark: SparkSession, tables_dir: str, alpha: float = 1.0,
                       model_version: str = DEFAULT_TRAINED_VERSION) -> DataFrame:
    """Coefficients of the penalised Poisson model fitted on all training counts."""
    fit = fit_poisson(training_table(spark, tables_dir), alpha=alpha)
    schema = StructType([StructField("model_version", StringType())] + COEF_SCHEMA.fields
                        + [StructField("n_rows", LongType())])
    return spark.createDataFrame([(model_version, *_coef_row(fit), fit.n_rows)], schema)


def poisson_fit_unpenalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum-likelihood coefficients (no penalty); w_hour is 0 since the hour never varies."""
    try:
        fit = fit_poisson(training_table(spark, tables_dir), alpha=0.0)
        rows = [_coef_row(fit)]
    except AllZeroTarget:
        rows = []
    return spark.createDataFrame(rows, COEF_SCHEMA)


def _split(tc: DataFrame, cut: str):
    d = F.lit(cut).cast("date")
    return tc.where(F.col("incident_date") < d), tc.where(F.col("incident_date") >= d)


def alpha_selection(spark: SparkSession, tables_dir: str, cut_date: str = DEFAULT_CUT,
                    alphas=ALPHAS) -> DataFrame:
    """Deviance on later history of models fitted on earlier history, per penalty."""
    train, test = _split(training_table(spark, tables_dir), cut_date)
    fits = fit_poisson_path(train, alphas)
    dev = test.agg(*[F.avg(poisson_deviance_term("crime_count", fit_rate(f))).alias(f"d{i}")
                     for i, f in enumerate(fits)]).first()
    devs = [dev[f"d{i}"] for i in range(len(fits))]
    best = min(range(len(alphas)), key=lambda i: (devs[i], alphas[i]))
    schema = StructType([StructField("alpha", DoubleType()), StructField("deviance", DoubleType()),
                         StructField("chosen", BooleanType())])
    return spark.createDataFrame([(float(a), devs[i], i == best) for i, a in enumerate(alphas)], schema)


def backtest_metrics(test: DataFrame, rate) -> DataFrame:
    """Error of daily rates against observed counts on held-out cell-days."""
    mu, y = rate, F.col("crime_count").cast("double")
    lo, hi = interval_lower(mu), interval_upper(mu)
    return test.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(y).alias("mean_observed"), F.avg(mu).alias("mean_predicted"),
        F.avg(F.abs(y - mu)).alias("mae"), F.sqrt(F.avg((y - mu) * (y - mu))).alias("rmse"),
        F.avg(poisson_deviance_term("crime_count", mu)).alias("deviance"),
        F.avg(F.when((y >= lo) & (y <= hi), 1.0).otherwise(0.0)).alias("coverage"))


def model_backtest_job(spark: SparkSession, tables_dir: str, cut_date: str = DEFAULT_CUT,
                       alpha: float = 1.0) -> DataFrame:
    train, test = _split(training_table(spark, tables_dir), cut_date)
    fit = fit_poisson(train, alpha=alpha)
    m = backtest_metrics(test, fit_rate(fit))
    return m.select(F.lit(fit.n_rows).cast("bigint").alias("n_train"), "n_test", "mean_observed",
                    "mean_predicted", "mae", "rmse", "deviance", "coverage")


def _model_rate(model: reg.ScoringModel):
    return poisson_rate(model.intercept, model.weights, FEATURES)


def calibration_bins(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL_ID,
                     edges=(0.0, 0.05, 0.1, 0.2, 0.5, 1.0, 2.0, 5.0)) -> DataFrame:
    """Mean predicted against mean observed daily count within bands of predicted rate."""
    model = reg.load_model(registry(spark, tables_dir), model_id)
    tc = training_table(spark, tables_dir).withColumn("rate", _model_rate(model))
    band = F.lit(0)
    for i, e in enumerate(edges[1:], start=1):
        band = F.when(F.col("rate") >= F.lit(e), F.lit(i)).otherwise(band)
    return (tc.groupBy(band.alias("band"))
              .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("rate").alias("mean_predicted"),
                   F.avg(F.col("crime_count").cast("double")).alias("mean_observed")))


def model_drift(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Monthly mean predicted against mean observed daily cell counts."""
    model = reg.load_model(registry(spark, tables_dir), model_id)
    tc = training_table(spark, tables_dir).withColumn("rate", _model_rate(model))
    agg = tc.groupBy(F.date_format("incident_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("rate").alias("mean_predicted"),
        F.avg(F.col("crime_count").cast("double")).alias("mean_observed"))
    return agg.withColumn("ratio", F.col("mean_observed") / F.col("mean_predicted"))


def model_comparison(spark: SparkSession, tables_dir: str, since: str = DEFAULT_CUT) -> DataFrame:
    """Every registered model scored on the same recent cell-days."""
    models = reg.load_all_models(registry(spark, tables_dir))
    recent = training_table(spark, tables_dir).where(F.col("incident_date") >= F.lit(since).cast("date"))
    scored = fc.score_with_models(recent, reg.models_column(models))
    y = F.col("crime_count").cast("double")
    return scored.groupBy("model_id", "model_version").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("rate").alias("mean_predicted"),
        F.avg(F.abs(y - F.col("rate"))).alias("mae"),
        F.avg(poisson_deviance_term("crime_count", "rate")).alias("deviance"))


def forecast_vs_actual(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL_ID,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Single-request forecasts against offences recorded in their cell over their horizon.

    Offences over any window come from per-cell running totals of the dense daily counts:
    actual = total(end) - total(start) + count(start). The running totals hold one row per
    cell-day, so both lookups are equi-joins on (cell_id, date) with no range join.
    """
    from pyspark.sql import Window
    model = reg.load_model(registry(spark, tables_dir), model_id)
    tc = training_table(spark, tables_dir)
    w = Window.partitionBy("cell_id").orderBy("incident_date").rowsBetween(Window.unboundedPreceding, 0)
    cum = tc.select("cell_id", "incident_date", "crime_count", F.sum("crime_count").over(w).alias("cum"))
    span = tc.agg(F.min("incident_date").alias("d0"), F.max("incident_date").alias("d1"))
    valid = validate_points(single_requests(requests(spark, tables_dir))).where("is_valid")
    fcst = (fc.score_points(valid, model)
            .withColumn("end_date", F.date_add("prediction_date", F.col("horizon_days") - 1)))
    d = span.first()
    if d["d0"] is None:
        fcst = fcst.where(F.lit(False))
    else:
        fcst = fcst.where((F.col("prediction_date") >= F.lit(d["d0"])) & (F.col("end_date") <= F.lit(d["d1"])))
    start = cum.select("cell_id", F.col("incident_date").alias("prediction_date"),
                       (F.col("cum") - F.col("crime_count")).alias("before"))
    end = cum.select("cell_id", F.col("incident_date").alias("end_date"), F.col("cum").alias("upto"))
    j = fcst.join(start, ["cell_id", "prediction_date"]).join(end, ["cell_id", "end_date"])
    actual = (F.col("upto") - F.col("before")).cast("bigint")
    return j.select("request_id", "cell_id", "prediction_date", "horizon_days", "predicted_count",
                    actual.alias("actual_count"),
                    ((F.col("confidence_lower") <= actual) & (actual <= F.col("confidence_upper")))
                    .alias("within_interval"), "risk_level")


def interval_coverage(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    rows = forecast_vs_actual(spark, tables_dir, model_id)
    return rows.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.avg(F.when(F.col("within_interval"), 1.0).otherwise(0.0)).alias("coverage"),
        F.avg(F.abs(F.col("actual_count") - F.col("predicted_count"))).alias("mae"))


def feature_table_fit(spark: SparkSession, tables_dir: str, reg_param: float = 0.01) -> DataFrame:
    """Poisson GLM of incident offence counts on the one-hot feature table (MLlib's
    distributed IRLS); one row per term with its coefficient."""
    from gridcast.operators import features as ft
    from gridcast.plans.history import feature_rows
    feats = feature_rows(spark, tables_dir)
    vocab = ft.fit_vocabularies(feats)
    enc = ft.encode(feats, vocab).where(F.col("crime_count").isNotNull())
    vec_cols = [f"{c}_vec" for c in ft.CATEGORICAL]
    enc = enc.select(*[array_to_vector(F.col(c).cast("array<double>")).alias(c) for c in vec_cols],
                     *[F.col(c).cast("double").alias(c) for c in ft.NUMERIC],
                     F.col("crime_count").cast("double").alias("label"))
    assembled = VectorAssembler(inputCols=vec_cols + list(ft.NUMERIC), outputCol="features").transform(enc)
    glm = GeneralizedLinearRegression(family="poisson", link="log", regParam=reg_param, maxIter=50)
    model = glm.fit(assembled)
    if model.summary.numIterations >= glm.getMaxIter():
        raise NotConverged(f"no optimum within {glm.getMaxIter()} steps")
    terms = ([f"{c}={v}" for c in ft.CATEGORICAL for v in vocab.values[c]] + list(ft.NUMERIC))
    coef = [float(x) for x in model.coefficients.toArray()]
    rows = [("intercept", float(model.intercept))] + list(zip(terms, coef))
    return spark.createDataFrame(rows, "term string, coefficient double")

def tree_model(train: DataFrame):
    """A regression tree of the daily offences of a cell on the model's features, as a pipeline.

    Days with equal features are merged first, so the tree grows on cells x weekdays x months rows
    at most. Each gets one more day of the overall mean, which keeps every rate above 0; a leaf
    holds at least 0.2% of all cell-days.
    """
    mean = train.agg(F.avg("crime_count")).first()[0]
    if not mean:
        raise AllZeroTarget("no offences to learn from")
    days = train.groupBy(*FEATURES).agg(F.sum("crime_count").alias("offences"), F.count(F.lit(1)).alias("n"))
    rows = days.select(*FEATURES, F.col("n").cast("double").alias("n"),
                       ((F.col("offences") + F.lit(mean)) / (F.col("n") + 1)).alias("rate"))
    tree = DecisionTreeRegressor(labelCol="rate", weightCol="n", predictionCol="predicted_rate", maxDepth=12,
                                 minWeightFractionPerNode=0.002, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), tree]).fit(rows)


def saved_model_forecast_job(spark: SparkSession, tables_dir: str, cut_date: str = DEFAULT_CUT) -> DataFrame:
    """Daily rates of cells from ``cut_date`` on, by a regression tree that learned from the days
    before, was saved as a pipeline and loaded back."""
    train, later = _split(training_table(spark, tables_dir), cut_date)
    path = work_path(spark, "saved-model")
    tree_model(train).save(path)
    scored = PipelineModel.load(path).transform(later)
    return scored.select("cell_id", "incident_date", "crime_count", F.col("predicted_rate").alias("rate"),
                         risk_level("predicted_rate").alias("risk_level"))


def last_logged(metric: str):
    """The value that a run logged last under a name; NULL and NaN don't count, a missing time is
    the earliest, and of values logged at once the smallest counts."""
    fits = F.filter("metrics", lambda m: (m["name"] == metric) & m["value"].isNotNull() & ~F.isnan(m["value"]))
    return -F.array_max(F.transform(fits, lambda m: F.struct(m["logged_at"].alias("at"), (-m["value"]).alias("v"))))["v"]


def model_registry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered model with its finished training runs, their metrics and the least
    deviance reached so far, to pick the model to serve.

    The running minimum is taken within each day of a model and carried over from the days
    before, so that a model with most of the runs isn't sorted in one task.
    """
    models = reg.model_catalog(registry(spark, tables_dir)).select("model_id", "model_version", "has_artifact")
    finished = (read_table(spark, tables_dir, "training_runs").dropDuplicates().where(F.col("status") == "FINISHED")
                .select("model_id", "run_id", "started_at", last_logged("deviance").alias("deviance"),
                        last_logged("mae").alias("mae"),
                        F.coalesce(F.to_date("started_at"), F.lit("0001-01-01").cast("date")).alias("day")))
    days = finished.groupBy("model_id", "day").agg(F.min("deviance").alias("least"))
    earlier = Window.partitionBy("model_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("model_id", "day", F.min("least").over(earlier).alias("least_before"))
    so_far = F.min("deviance").over(Window.partitionBy("model_id", "day").orderBy("started_at", "run_id"))
    runs = (finished.withColumn("least_of_day", so_far).join(before, ["model_id", "day"]).join(models, "model_id")
            .select("model_id", "run_id", "model_version", "has_artifact", "started_at", "deviance", "mae",
                    F.least("least_of_day", "least_before").alias("least_deviance")))
    never_run = models.join(days.select("model_id").distinct(), "model_id", "left_anti")
    return runs.unionByName(never_run, allowMissingColumns=True)


# ---- reference SQL (DuckDB) of what the queries return ------------------------------

def _scored_training(model_sql: str) -> str:
    return f"""SELECT t.*, {_q.rate('m', 't.lat_bin', 't.lon_bin', 't.day_of_week', 't.month', '12')} AS rate
FROM ({_q.TRAINING}) t, ({model_sql}) m"""


CALIBRATION_BINS_SQL = f"""SELECT CASE WHEN rate >= 5 THEN 7 WHEN rate >= 2 THEN 6 WHEN rate >= 1 THEN 5
  WHEN rate >= 0.5 THEN 4 WHEN rate >= 0.2 THEN 3 WHEN rate >= 0.1 THEN 2 WHEN rate >= 0.05 THEN 1 ELSE 0 END AS band,
  count(*) AS n_rows, avg(rate) AS mean_predicted, avg(crime_count) AS mean_observed
FROM ({_scored_training(_q.model())}) GROUP BY band"""

MODEL_DRIFT_SQL = f"""SELECT strftime(incident_date, '%Y-%m') AS month, count(*) AS n_rows, avg(rate) AS mean_predicted,
  avg(crime_count) AS mean_observed, avg(crime_count) / avg(rate) AS ratio
FROM ({_scored_training(_q.model())}) GROUP BY strftime(incident_date, '%Y-%m')"""

_DEVIANCE = "2 * (CASE WHEN crime_count > 0 THEN crime_count * ln(crime_count / rate) ELSE 0 END - (crime_count - rate))"

MODEL_COMPARISON_SQL = f"""SELECT t.model_id, t.model_version, count(*) AS n_rows, avg(rate) AS mean_predicted,
  avg(abs(crime_count - rate)) AS mae, avg({_DEVIANCE}) AS deviance
FROM (SELECT t.*, m.model_id, m.model_version,
        {_q.rate('m', 't.lat_bin', 't.lon_bin', 't.day_of_week', 't.month', '12')} AS rate
      FROM ({_q.TRAINING}) t, ({_q.MODELS}) m WHERE t.incident_date >= DATE '2025-01-01') t
GROUP BY ALL"""

FORECAST_VS_ACTUAL_SQL = f"""WITH tc AS ({_q.TRAINING}),
span AS (SELECT min(incident_date) AS d0, max(incident_date) AS d1 FROM tc),
f AS (SELECT s.*, {_q.round_count('mu')} AS predicted_count,
        {_q.round_interval('greatest(0::DOUBLE, mu - 1.96::DOUBLE * sqrt(mu))')} AS lo,
        {_q.round_interval('mu + 1.96::DOUBLE * sqrt(mu)')} AS hi, {_q.risk('mu')} AS risk_level,
        s.prediction_date + (s.horizon - 1) AS end_date
      FROM ({_q.SCORED}) s WHERE s.batch_id IS NULL)
SELECT f.request_id, f.cell_id, f.prediction_date, f.horizon AS horizon_days, f.predicted_count,
  CAST(sum(tc.crime_count) AS BIGINT) AS actual_count,
  f.lo <= sum(tc.crime_count) AND sum(tc.crime_count) <= f.hi AS within_interval, f.risk_level
FROM f, span, tc
WHERE f.prediction_date >= span.d0 AND f.end_date <= span.d1
  AND tc.cell_id = f.cell_id AND tc.incident_date BETWEEN f.prediction_date AND f.end_date
GROUP BY f.request_id, f.cell_id, f.prediction_date, f.horizon, f.predicted_count, f.lo, f.hi, f.risk_level"""

INTERVAL_COVERAGE_SQL = f"""SELECT risk_level, count(*) AS n_forecasts, avg(CASE WHEN within_interval THEN 1.0 ELSE 0.0 END) AS coverage,
  avg(abs(actual_count - predicted_count)) AS mae
FROM ({FORECAST_VS_ACTUAL_SQL}) GROUP BY risk_level"""

MODEL_REGISTRY_HISTORY_SQL = f"""WITH runs AS (SELECT *, row_number() OVER () AS r FROM (SELECT DISTINCT * FROM training_runs)
              WHERE status = 'FINISHED'),
logged AS (SELECT r, unnest(metrics, recursive := true) FROM runs),
ranked AS (SELECT *, row_number() OVER (PARTITION BY r, name ORDER BY logged_at DESC NULLS LAST, value) AS k
           FROM logged WHERE value IS NOT NULL AND NOT isnan(value)),
last AS (SELECT r, max(value) FILTER (WHERE name = 'deviance') AS deviance, max(value) FILTER (WHERE name = 'mae') AS mae
         FROM ranked WHERE k = 1 GROUP BY r),
full_runs AS (SELECT model_id, run_id, started_at, deviance, mae,
    min(deviance) OVER (PARTITION BY model_id ORDER BY started_at NULLS FIRST, run_id NULLS FIRST) AS least_deviance
  FROM runs LEFT JOIN last USING (r))
SELECT m.model_id, run_id, m.model_version, g.has_artifact, started_at, deviance, mae, least_deviance
FROM ({_q.MODELS}) m JOIN model_registry g USING (model_id) LEFT JOIN full_runs f ON f.model_id = m.model_id"""
