"""Model registry: resolve versions and metadata, and load coefficients for scoring.

A registry row either points to a saved model (``has_artifact``) with its coefficients and a
metadata text, or records a model that was never saved, which the service replaces by the
baseline: a constant daily rate of 5 (intercept ln 5, zero weights), version ``baseline_v1``.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.text import is_json
from gridcast.settings import (BASELINE_INTERCEPT, BASELINE_NAME, BASELINE_TYPE, BASELINE_VERSION,
                               FEATURES, MODEL_GRID, UNKNOWN_VERSION, WEIGHT_COLUMNS)
from gridcast.sources.tables import MODEL_REGISTRY

METADATA_SCHEMA = ("version STRING, name STRING, type STRING, features ARRAY<STRING>, "
                   "trained_at STRING, metrics MAP<STRING, STRING>")


def _metadata(df: DataFrame) -> DataFrame:
    """Parse metadata_json; ``meta_ok`` is true only for text that is one whole JSON object."""
    readable = is_json(F.col("metadata_json")) & F.json_object_keys(F.col("metadata_json")).isNotNull()
    return (df.withColumn("meta_ok", F.coalesce(readable, F.lit(False)))
              .withColumn("meta", F.when(F.col("meta_ok"), F.from_json("metadata_json", METADATA_SCHEMA))))


def _version():
    """Resolved version: metadata 'version' verbatim, 'unknown', or the baseline's."""
    art = F.col("has_artifact")
    return (F.when(art, F.coalesce(F.col("meta.version"), F.lit(UNKNOWN_VERSION)))
             .otherwise(F.lit(BASELINE_VERSION)))


def model_catalog(registry: DataFrame) -> DataFrame:
    """Version, name, type and features of every registered model.

    Without an artifact the service runs the baseline whatever the metadata says. With one,
    the version is the metadata's ``version`` value verbatim, or ``unknown`` when the metadata
    is missing, unreadable, not an object or lacks the key.
    """
    m = _metadata(registry)
    art = F.col("has_artifact")
    baseline_features = F.array(*[F.lit(f) for f in FEATURES])
    return m.select(
        "model_id", "has_artifact", _version().alias("model_version"),
        F.when(art, F.col("meta.name")).otherwise(F.lit(BASELINE_NAME)).alias("model_name"),
        F.when(art, F.col("meta.type")).otherwise(F.lit(BASELINE_TYPE)).alias("model_type"),
        F.when(art, F.col("meta.features")).otherwise(baseline_features).alias("features"),
    )


def model_info(registry: DataFrame, grid_rows: int = MODEL_GRID.rows, grid_cols: int = MODEL_GRID.cols) -> DataFrame:
    """The model-information view: catalog fields plus training time, metrics and grid shape."""
    m = _metadata(registry)
    art = F.col("has_artifact")
    empty = F.create_map().cast("map<string,string>")
    return m.select(
        "model_id",
        F.when(art, F.col("meta.name")).otherwise(F.lit(BASELINE_NAME)).alias("model_name"),
        _version().alias("model_version"),
        F.when(art & F.col("meta.trained_at").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$"),
               F.col("meta.trained_at").try_cast("timestamp_ntz")).alias("trained_at"),
        F.when(art, F.col("meta.features")).otherwise(F.array(*[F.lit(f) for f in FEATURES])).alias("features"),
        F.when(art, F.coalesce(F.col("meta.metrics"), empty)).otherwise(empty).alias("metrics"),
        F.array(F.lit(grid_rows), F.lit(grid_cols)).alias("grid_shape"))


def _scoring_rows(registry: DataFrame, *also: str) -> DataFrame:
    """Every registry row with the coefficients it scores with and its resolved version."""
    art = F.col("has_artifact")
    coef = [F.when(art, F.col("intercept")).otherwise(F.lit(BASELINE_INTERCEPT)).alias("intercept")]
    coef += [F.when(art, F.col(w)).otherwise(F.lit(0.0)).alias(w) for w in WEIGHT_COLUMNS]
    return _metadata(registry).select("model_id", *coef, _version().alias("model_version"), *also)


def resolved_models(registry: DataFrame) -> DataFrame:
    """Every registered model with the coefficients it scores with and its resolved version.

    A model that was trained again counts as it was registered last.
    """
    columns = registry.columns
    return _scoring_rows(registry.groupBy("model_id").agg(F.max_by(F.struct(*columns), "registered_at").alias("last"))
                         .select("last.*"))


@dataclass(frozen=True)
class ScoringModel:
    """Coefficients of one Poisson model, applied as literals inside generated code."""

    model_id: str
    model_version: str
    intercept: float
    weights: tuple[float, ...]

def load_model(registry: DataFrame, model_id: str) -> ScoringModel:
    """Fetch one model's coefficients; a model without artifact gives the baseline."""
    r = resolved_models(registry.filter(F.col("model_id") == F.lit(model_id))).first()
    if r is None:
        raise ValueError(f"model {model_id!r} is not in the registry")
    return ScoringModel(r["model_id"], r["model_version"], r["intercept"],
                        tuple(r[w] for w in WEIGHT_COLUMNS))


def with_model_in_force(requests: DataFrame, registry: DataFrame, at: str = "received_at") -> tuple[DataFrame, ScoringModel]:
    """``requests`` with the model registered last, but not after ``at``, and that model for scoring.

    Of models registered at once the greatest model_id counts; before the first registration the
    baseline does, without a model_id. The registry has a row for each training, whatever the
    number of requests, so it travels with the plan as one array in order of registration, in which each
    request finds its model by halving. Requests aren't shuffled, however many models there are.
    """
    known = _scoring_rows(registry.where("registered_at is not null"), F.unix_micros(F.col("registered_at").cast("timestamp")).alias("since")).collect()
    baseline = {"model_id": None, "model_version": BASELINE_VERSION, "intercept": BASELINE_INTERCEPT, **dict.fromkeys(WEIGHT_COLUMNS, 0.0), "since": -2 ** 63}
    rows = [baseline, *sorted((r.asDict() for r in known), key=lambda r: (r["since"], r["model_id"]))]
    fields = ", ".join(f"{c}: double" for c in ("intercept", *WEIGHT_COLUMNS))
    models = F.from_json(F.lit(json.dumps(rows, ensure_ascii=False)), f"array<struct<model_id: string, model_version: string, {fields}, since: bigint>>")
    steps = F.lit([1 << i for i in reversed(range(len(rows).bit_length()))])
    asked = F.unix_micros(F.col(at).cast("timestamp"))
    place = F.aggregate(steps, F.lit(0), lambda i, step: F.when(F.get(models, i + step)["since"] <= asked, i + step).otherwise(i))
    column = lambda name: F.col(f"in_force.{name}")
    return (requests.withColumn("in_force", F.get(models, place)).withColumn("model_id", column("model_id")),
            ScoringModel("", column("model_version"), column("intercept"), tuple(column(w) for w in WEIGHT_COLUMNS)))


def register_fit(spark: SparkSession, fit, registry_path: str, model_id: str, model_version: str, metrics: dict | None = None,
                 trained_at: dt.datetime | None = None) -> None:
    """Append a fitted Poisson model to a registry: coefficients, artifact flag and metadata."""
    trained_at = trained_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    meta = {"version": model_version, "name": "PoissonRegressor", "type": "trained", "features": list(FEATURES),
            "trained_at": trained_at.strftime("%Y-%m-%dT%H:%M:%S"), "alpha": fit.alpha, "metrics": {**(metrics or {}), "n_rows": fit.n_rows}}
    row = (model_id, True, json.dumps(meta), fit.intercept, *[fit.weights[f] for f in FEATURES], trained_at)
    spark.createDataFrame([row], MODEL_REGISTRY).write.mode("append").parquet(registry_path)


def load_all_models(registry: DataFrame) -> list[ScoringModel]:
    """All registered models; a registry has a row for each training, whatever the data's size."""
    rows = resolved_models(registry).collect()
    return [ScoringModel(r["model_id"], r["model_version"], r["intercept"],
                         tuple(r[w] for w in WEIGHT_COLUMNS)) for r in sorted(rows, key=lambda r: r["model_id"])]


def models_column(models: list[ScoringModel]):
    """An array literal of (model_id, model_version, intercept, w_...) structs, for ``explode``."""
    rows = [{"model_id": m.model_id, "model_version": m.model_version, "intercept": m.intercept,
             **dict(zip(WEIGHT_COLUMNS, m.weights))} for m in models]
    weights = ", ".join(f"{w}: double" for w in WEIGHT_COLUMNS)
    return F.from_json(F.lit(json.dumps(rows, ensure_ascii=False)),
                       f"array<struct<model_id: string, model_version: string, intercept: double, {weights}>>")
