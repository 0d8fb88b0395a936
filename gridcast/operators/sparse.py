"""Poisson regression with an L1 penalty, by proximal Newton steps on Spark aggregates.

Minimises mean(mu - y ln mu) + alpha * sum |w|, mu = exp(b0 + w . x), the intercept b0 unpenalised,
on rows whose features are one-hot labels and a few numbers. Each step asks the data once for the
objective, gradient and Hessian; the quadratic model with the penalty is then minimised weight by
weight on the driver, which sets useless weights to exactly 0 (Lee, Sun and Saunders, "Proximal
Newton-type methods for minimizing composite functions", 2014).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.fit import AllZeroTarget, NotConverged
from gridcast.session import keep


def _design(rows: pd.DataFrame, labels: dict[str, list], numbers: dict[str, float]) -> np.ndarray:
    """Intercept, one column per label, and the centred numbers."""
    hot = [np.asarray(rows[c].to_numpy()[:, None] == np.array(values, object), float) for c, values in labels.items()]
    return np.column_stack([np.ones(len(rows)), *hot, *[rows[c].to_numpy(float) - centre for c, centre in numbers.items()]])


def _sums(rows: DataFrame, beta: np.ndarray, labels: dict, numbers: dict, curved: bool) -> tuple[float, np.ndarray, np.ndarray | None]:
    """Sums over all rows of the loss, its gradient and, if ``curved``, its Hessian.

    A partition returns one vector as long as the Hessian has entries.
    """
    size = len(beta)

    def run(frames):
        total = np.zeros(1 + size + size * size * curved)
        for frame in frames:
            x, n, y = _design(frame, labels, numbers), frame["n"].to_numpy(float), frame["sy"].to_numpy(float)
            eta = x @ beta
            mu = n * np.exp(eta)
            total[0] += (mu - y * eta).sum()
            total[1:1 + size] += x.T @ (mu - y)
            if curved:
                total[1 + size:] += ((x * mu[:, None]).T @ x).ravel()
        yield pd.DataFrame({"at": np.arange(len(total)), "v": total})

    v = (rows.mapInPandas(run, "at int, v double").groupBy("at").agg(F.sum("v").alias("v")).orderBy("at").toPandas())["v"].to_numpy()
    return v[0], v[1:1 + size], v[1 + size:].reshape(size, size) if curved else None


def _step(beta: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, alphas: np.ndarray) -> np.ndarray:
    """The minimiser of the quadratic model plus the penalty, by coordinate descent."""
    new, slope = beta.copy(), gradient.copy()
    for _ in range(20_000):
        most = 0.0
        for j in range(len(new)):
            if hessian[j, j] <= 1e-14:
                # A column without weight, such as a label that never occurs with a target.
                value = 0.0 if alphas[j] else new[j]
            else:
                free = new[j] - slope[j] / hessian[j, j]
                value = np.sign(free) * max(abs(free) - alphas[j] / hessian[j, j], 0.0)
            move = value - new[j]
            if move:
                slope += hessian[:, j] * move
                new[j] = value
                most = max(most, abs(move) * np.sqrt(hessian[j, j]))
        if most < 1e-12:
            break
    return new


def fit_sparse(rows: DataFrame, labels: dict[str, list], numbers: list[str], target: str = "crime_count", alpha: float = 0.001,
               tolerance: float = 1e-9, max_steps: int = 100) -> list[tuple[str, float]]:
    """(feature, weight) of the intercept, every label ("column=label") and every number.

    Rows without target are left out. Numbers enter as they are; they are centred inside, which
    moves the intercept alone. Stops when the optimality conditions hold to ``tolerance``.
    """
    columns = [*labels, *numbers]
    known = keep(rows.where(F.col(target).isNotNull()).groupBy(*columns)
                 .agg(F.count("*").cast("double").alias("n"), F.sum(target).cast("double").alias("sy")))
    summary = known.agg(F.sum("n").alias("n"), F.sum("sy").alias("sy"), *[(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in numbers]).first()
    if not summary["sy"]:
        raise AllZeroTarget("the target is nowhere above 0")
    count, centres = summary["n"], {c: summary[c] for c in numbers}
    names = ["intercept", *(f"{c}={v}" for c, values in labels.items() for v in values), *numbers]
    alphas = np.array([0.0, *[alpha] * (len(names) - 1)])
    beta = np.zeros(len(names))
    beta[0] = np.log(summary["sy"] / count)
    ask = lambda b, curved: [None if v is None else v / count for v in _sums(known, b, labels, centres, curved)]
    loss, gradient, hessian = ask(beta, True)
    for _ in range(max_steps):
        off = np.where(beta != 0, np.abs(gradient + alphas * np.sign(beta)), np.maximum(np.abs(gradient) - alphas, 0))
        if off.max() <= tolerance:
            shift = sum(beta[names.index(c)] * centre for c, centre in centres.items())
            return [("intercept", float(beta[0] - shift)), *zip(names[1:], map(float, beta[1:]))]
        new, share = _step(beta, gradient, hessian, alphas), 1.0
        gain = gradient @ (new - beta) + alphas @ (np.abs(new) - np.abs(beta))
        while True:
            tried = new if share == 1.0 else beta + share * (new - beta)
            after = ask(tried, True)
            if after[0] + alphas @ np.abs(tried) <= loss + alphas @ np.abs(beta) + 1e-4 * share * gain + 1e-13:
                break
            share /= 2
            if share < 1e-8:
                raise NotConverged("no step lowers the objective")
        beta, (loss, gradient, hessian) = tried, after
    raise NotConverged(f"no optimum within {max_steps} steps")
