"""Penalised Poisson regression fitted with Newton's method on Spark aggregates.

Objective (the one the service's model minimises, with raw, unscaled features):

    mean over rows of (mu - y * ln mu) + alpha / 2 * ||w||^2,   mu = exp(b0 + w . x)

with no penalty on the intercept b0. Rows that share a feature vector contribute
n * mu - (sum of y) * eta, so the training table is first compressed to one row per distinct
feature vector with (n, sum y); for daily cell counts that is at most cells x 7 x 12 rows
whatever the length of history. Each Newton step is then one aggregation returning the
objective, gradient and Hessian sums; only those few numbers reach the driver, where the
small linear system is solved (iteratively reweighted least squares, Nelder and
Wedderburn 1972). A backtracking line search keeps every step descending.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.settings import FEATURES


class NotConverged(ArithmeticError):
    """Raised when the fit stops short of its optimum."""


class AllZeroTarget(ValueError):
    """Raised when every target is 0: the Poisson likelihood has no finite maximum."""


@dataclass
class PoissonFit:
    intercept: float
    weights: dict
    n_rows: int
    iterations: int
    objective: float
    alpha: float
    features: tuple = FEATURES
    history: list = field(default_factory=list)

    def coefficients(self) -> dict:
        d = {"intercept": self.intercept}
        d.update({f"w_{k}": self.weights[k] for k in self.features})
        return d


def compress(train: DataFrame, features=FEATURES, target: str = "crime_count") -> DataFrame:
    """One row per distinct feature vector with its row count n and target sum sy."""
    return train.groupBy(*[F.col(c).cast("double").alias(c) for c in features]).agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(F.col(target).cast("double")).alias("sy"))


def likelihood_sums(rows: pd.DataFrame, betas: np.ndarray, free: list[str]) -> np.ndarray:
    """Objective, gradient and Hessian of a compressed table at each beta, summed into one vector."""
    X = np.column_stack([np.ones(len(rows))] + [rows[c].to_numpy(dtype=float) for c in free])
    n, sy = rows["n"].to_numpy(dtype=float), rows["sy"].to_numpy(dtype=float)
    eta = X @ betas.T
    w = n[:, None] * np.exp(eta)
    return np.concatenate([(w - sy[:, None] * eta).sum(axis=0), (X.T @ (w - sy[:, None])).T.ravel(),
                           np.einsum("ri,rj,rk->kij", X, X, w).ravel()])


def _distributed_sums(comp: DataFrame, betas: np.ndarray, free: list[str]) -> np.ndarray:
    """``likelihood_sums`` over all partitions of a compressed table.

    Every partition reduces its Arrow batches to a single vector, and only those vectors (one per
    partition) reach the driver. Coefficients travel in the task closure, so no code is
    regenerated from one Newton step to the next.
    """
    def partial_sums(batches):
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"v": [likelihood_sums(pdf, betas, free).tolist()]})

    return np.sum([np.array(r["v"]) for r in comp.mapInPandas(partial_sums, "v array<double>").collect()], axis=0)


def fit_poisson(train: DataFrame, alpha: float = 1.0, features=FEATURES, target: str = "crime_count",
                max_iter: int = 100, tol: float = 1e-10) -> PoissonFit:
    """Fit the penalised Poisson regression of ``target`` on ``features``.

    A feature that never varies (the constant hour) cannot be told apart from the intercept;
    its optimal weight is 0 whatever the penalty, so it is left out of the fit and reported
    as 0.
    """
    return fit_poisson_path(train, [alpha], features, target, max_iter, tol)[0]


def fit_poisson_path(train: DataFrame, alphas, features=FEATURES, target: str = "crime_count",
                     max_iter: int = 100, tol: float = 1e-10) -> list[PoissonFit]:
    """Fit one model per penalty in ``alphas``; every Newton step of every model shares one
    aggregation pass over the compressed table."""
    return fit_sums(compress(train, features, target), alphas, features, max_iter, tol)


def fit_sums(comp: DataFrame, alphas, features=FEATURES, max_iter: int = 100, tol: float = 1e-10) -> list[PoissonFit]:
    """The same for a table that is compressed already: feature vectors with n rows and target sum sy."""
    comp = comp.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary = comp.agg(F.sum("n").alias("n"), F.sum("sy").alias("sy"),
                           *[F.min(c).alias(f"lo_{c}") for c in features],
                           *[F.max(c).alias(f"hi_{c}") for c in features]).first()
        varying = [c for c in features if summary[f"lo_{c}"] != summary[f"hi_{c}"]]
        return _fit(lambda betas: _distributed_sums(comp, betas, varying), int(summary["n"] or 0), summary["sy"],
                    varying, alphas, features, max_iter, tol)
    finally:
        comp.unpersist()


def fit_compressed(rows: pd.DataFrame, alpha: float = 1.0, features=FEATURES, max_iter: int = 100,
                   tol: float = 1e-10) -> PoissonFit:
    """The fit of a compressed table that one task holds, for many small fits side by side."""
    varying = [c for c in features if rows[c].nunique() > 1]
    return _fit(lambda betas: likelihood_sums(rows, betas, varying), int(rows["n"].sum()), float(rows["sy"].sum()),
                varying, [alpha], features, max_iter, tol)[0]


def _fit(sums, n_rows: int, total, free: list[str], alphas, features, max_iter: int, tol: float) -> list[PoissonFit]:
    """Newton's method for every penalty at once; ``sums`` gives the likelihood sums at some betas.

    ``free`` names the features that vary. Any other only shifts the intercept; with the intercept
    free and unpenalised its optimal weight is exactly 0 for every penalty, so it is left out.
    """
    if n_rows == 0 or not total:
        raise AllZeroTarget("the training target is all zero (or there are no rows)")
    alphas = [float(a) for a in alphas]
    penalties = [np.array([0.0] + [a] * len(free)) for a in alphas]
    start = np.zeros(len(free) + 1)
    start[0] = math.log(total / n_rows)

    def evaluate(betas, which):
        k, p = len(betas), len(start)
        v = sums(np.array(betas)) / n_rows
        g, h = v[k:k + k * p].reshape(k, p), v[k + k * p:].reshape(k, p, p)
        return [(v[i] + 0.5 * float(np.sum(penalties[j] * b * b)), g[i] + penalties[j] * b, h[i] + np.diag(penalties[j]))
                for i, (b, j) in enumerate(zip(betas, which))]

    active = list(range(len(alphas)))
    betas = [start.copy() for _ in active]
    stats = evaluate(betas, active)
    traces = [[s[0]] for s in stats]
    iters = [0] * len(alphas)
    while active:
        steps = {k: np.linalg.solve(stats[k][2], stats[k][1]) for k in active}
        t = {k: 1.0 for k in active}
        pending = list(active)
        while pending:
            candidates = [betas[k] - t[k] * steps[k] for k in pending]
            longer = []
            for k, candidate, ev in zip(pending, candidates, evaluate(candidates, pending)):
                if t[k] < 1e-10 and float(np.max(np.abs(steps[k]))) > 1e-7:
                    raise NotConverged(f"no step lowers the objective at penalty {alphas[k]}")
                if ev[0] <= stats[k][0] + 1e-13 * abs(stats[k][0]) or t[k] < 1e-10:
                    betas[k], stats[k] = candidate, ev
                    traces[k].append(ev[0])
                else:
                    t[k] *= 0.5
                    longer.append(k)
            pending = longer
        for k in active:
            iters[k] += 1
        active = [k for k in active if float(np.max(np.abs(t[k] * steps[k]))) >= tol]
        if any(iters[k] >= max_iter for k in active):
            raise NotConverged(f"no optimum within {max_iter} steps")
    return [PoissonFit(float(b[0]) + 0.0, {c: 0.0 for c in features} | {c: float(w) + 0.0 for c, w in zip(free, b[1:])},
                       n_rows, iters[k], stats[k][0], alphas[k], tuple(features), traces[k])
            for k, b in enumerate(betas)]
