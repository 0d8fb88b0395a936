"""Uncertainty of a fitted model by the Poisson bootstrap.

A refit gives every training row an independent random weight from a Poisson distribution of mean
1, as if the rows had been drawn anew. Rows with equal features and target are interchangeable, and
the sum of k such weights is Poisson with mean k, so they are drawn for whole groups: the work
depends on the number of different rows, not on the length of history. The draws follow from the
group's values alone; a rerun gives the same ones, however the rows are distributed.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.scoring import poisson_rate
from gridcast.operators.fit import fit_compressed
from gridcast.settings import FEATURES

#: Refits; a standard deviation from so many is off by 5% on average.
REFITS = 200


def _weighted(refits: int, features: tuple):
    """Weighted row count and target sum per feature vector and refit, of each group of equal rows."""
    def run(frames):
        for frame in frames:
            n = np.stack([np.random.default_rng(seed & 0x7FFFFFFFFFFFFFFF).poisson(k, refits) for seed, k in zip(frame["seed"], frame["k"])])
            out = {c: np.repeat(frame[c].to_numpy(float), refits) for c in features}
            yield pd.DataFrame({"refit": np.tile(np.arange(refits), len(frame)), **out, "n": n.ravel().astype(float),
                                "sy": (n * frame["target"].to_numpy(float)[:, None]).ravel()})
    return run


def bootstrap_fits(train: DataFrame, alpha: float = 1.0, refits: int = REFITS, features: tuple = FEATURES,
                   target: str = "crime_count") -> list[tuple[float, ...]]:
    """(intercept, weights...) of the penalised Poisson regression under each refit's random weights.

    All refits come from one pass over ``train`` and run side by side, one to a task. A refit whose
    weights leave no target above 0 has no minimum and is left out.
    """
    groups = (train.groupBy(*features, F.col(target).alias("target")).agg(F.count("*").alias("k"))
              .withColumn("seed", F.xxhash64(*features, "target")))
    columns = ", ".join(f"{c} double" for c in features)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        if not rows["sy"].sum():
            return pd.DataFrame({"b": []})
        # In one order, as sums of doubles depend on it.
        found = fit_compressed(rows.sort_values(list(features), ignore_index=True), alpha, features)
        return pd.DataFrame({"b": [[found.intercept, *(found.weights[c] for c in features)]]})

    sums = (groups.mapInPandas(_weighted(refits, tuple(features)), f"refit int, {columns}, n double, sy double")
            .groupBy("refit", *features).agg(F.sum("n").alias("n"), F.sum("sy").alias("sy")))
    return sorted(tuple(r["b"]) for r in sums.groupBy("refit").applyInPandas(fit, "b array<double>").collect())


def rate_deviation(fits: list[tuple[float, ...]], features=FEATURES) -> Column:
    """Standard deviation over the refits of the rate at a row's features."""
    betas = F.from_json(F.lit(json.dumps(fits)), "array<array<double>>")

    def add(total: Column, b: Column) -> Column:
        rate = poisson_rate(b[0], [b[i + 1] for i in range(len(features))], features)
        return F.struct((total["sum"] + rate).alias("sum"), (total["squares"] + rate * rate).alias("squares"))

    def deviation(total: Column) -> Column:
        squares = total["squares"] - total["sum"] * total["sum"] / len(fits)
        return F.sqrt(F.greatest(F.lit(0.0), squares) / max(len(fits) - 1, 1))

    return F.aggregate(betas, F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("squares")), add, deviation)
