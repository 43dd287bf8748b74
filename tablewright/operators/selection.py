"""Feature selection and least squares from one distributed moments pass.

All that reaches the driver is the mean vector and covariance matrix of the
features and target (size grows with the square of the feature count, not
with the rows).  Univariate F tests, ordinary least squares and recursive
feature elimination are then small dense problems.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.missing import is_present


@dataclass(frozen=True)
class Moments:
    names: tuple
    n: int
    mean: np.ndarray
    cov: np.ndarray

    def sub(self, idx: Sequence[int]) -> np.ndarray:
        return self.cov[np.ix_(idx, idx)]


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every one of ``cols`` is present."""
    cond = None
    for c in cols:
        p = is_present(df, c)
        cond = p if cond is None else cond & p
    return df.where(cond)


def _joined(a: tuple, b: tuple) -> tuple:
    """Co-moments of two sets of rows together: for each pair of columns the rows with both, their means and summed products of deviations."""
    (n, mean, dev), (m, other, more) = a, b
    total, step = np.maximum(n + m, 1), other - mean
    return n + m, mean + step * m / total, dev + more + step * step.T * n * m / total


def _co_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all rows of a task: their number and co-moments."""
    rows, found = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        there = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
        x = np.column_stack([c.fill_null(0.0).to_numpy(zero_copy_only=False) for c in batch.columns])
        center = x.sum(axis=0) / np.maximum(there.sum(axis=0), 1)
        x = np.where(there > 0, x - center, 0.0)
        both = there.T @ there
        mean = x.T @ there / np.maximum(both, 1)
        part = both, mean + center[:, None], x.T @ x - both * mean * mean.T
        rows, found = rows + batch.num_rows, _joined(found, part) if found else part
    if found:
        yield pa.RecordBatch.from_pydict({"n": [rows], **{k: [p.ravel()] for k, p in zip(("both", "mean", "dev"), found)}})


def moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Count, means and population covariances of ``cols`` in one pass.

    A null counts neither for its column's mean nor for the covariances with it.
    Every task sends one small matrix of sums, whatever its rows.
    """
    cols = list(cols)
    k = len(cols)
    parts = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)]).mapInArrow(
        _co_moments, "n long, both array<double>, mean array<double>, dev array<double>").collect()
    n, mean, dev = reduce(_joined, [tuple(np.reshape(r[c], (k, k)) for c in ("both", "mean", "dev")) for r in parts], (np.zeros((k, k)),) * 3)
    missing = np.where(n > 0, 0.0, np.nan)
    return Moments(tuple(cols), sum(r["n"] for r in parts), np.diag(mean + missing).copy(), dev / np.maximum(n, 1) + missing)


def grouped_moments(df: DataFrame, cols: Sequence[str], group: str) -> dict[object, Moments]:
    """Moments of every group of rows, in one pass; for few groups."""
    cols, k = list(cols), len(cols)
    places = [(i, j) for i in range(k) for j in range(i, k)]
    rows = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(c) for c in cols]).alias("mean"),
        F.array(*[F.covar_pop(cols[i], cols[j]) for i, j in places]).alias("cov")).collect()
    found = {}
    for r in rows:
        cov = np.zeros((k, k))
        for (i, j), value in zip(places, r["cov"]):
            cov[i, j] = cov[j, i] = value
        found[r[group]] = Moments(tuple(cols), r["n"], np.array(r["mean"]), cov)
    return found


def pooled(parts: Sequence[Moments]) -> Moments:
    """Moments of the rows of all ``parts`` together."""
    n = sum(p.n for p in parts)
    mean = sum(p.n * p.mean for p in parts) / n
    cov = sum(p.n * (p.cov + np.outer(p.mean - mean, p.mean - mean)) for p in parts) / n
    return Moments(parts[0].names, n, mean, cov)


def squared_error(m: Moments, features: Sequence[str], target: str, intercept: float, beta: np.ndarray) -> float:
    """Mean squared error of a linear model on the rows behind ``m``."""
    weights = np.zeros(len(m.names))
    weights[[m.names.index(f) for f in features]] = -beta
    weights[m.names.index(target)] = 1.0
    return float((weights @ m.mean - intercept) ** 2 + max(weights @ m.cov @ weights, 0.0))


def cross_validate(df: DataFrame, features: Sequence[str], target: str, fold: str) -> DataFrame:
    """Error of least squares on unseen folds for every number of features.

    Each fold is predicted by models of the other folds' rows, from which the
    feature with the smallest raw coefficient is dropped until one is left.  One
    pass over the rows gives each fold's moments; fits and errors follow from
    them.  ``chosen`` marks the number of features with the smallest error over
    all folds.  With a single fold there is nothing to learn from, and no row.
    """
    folds = grouped_moments(df, [*features, target], fold)
    rows, errors = [], {}
    for name, own in sorted(folds.items()):
        others = [m for other, m in folds.items() if other != name]
        if not others:
            continue
        train, alive = pooled(others), list(features)
        while alive:
            intercept, beta = ols_coefficients(train, alive, target)
            mse = squared_error(own, alive, target, intercept, beta)
            rows.append((len(alive), name, ",".join(alive), own.n, math.sqrt(mse), math.sqrt(own.cov[-1, -1])))
            errors[len(alive)] = errors.get(len(alive), 0.0) + own.n * mse
            alive.pop(int(np.argmin(np.abs(beta))))
    n = sum(m.n for m in folds.values())
    best = min(errors, key=lambda k: (errors[k], k), default=None)
    return df.sparkSession.createDataFrame(
        [(*r, math.sqrt(errors[r[0]] / n), r[0] == best) for r in rows],
        "n_features int, fold int, features string, n_rows bigint, rmse double, baseline_rmse double, pooled_rmse double, chosen boolean")


def f_survival(f: float, d1: float, d2: float) -> float:
    """P(F > f) for an F(d1, d2) variable, by the incomplete beta function of Spark's Commons Math."""
    if math.isnan(f):
        return f
    beta = SparkSession.active().sparkContext._jvm.org.apache.commons.math3.special.Beta
    share = 0.0 if math.isinf(f) else d2 / (d2 + d1 * max(f, 0.0))
    return beta.regularizedBeta(share, d2 / 2.0, d1 / 2.0)


def f_scores(m: Moments, features: Sequence[str], target: str) -> list[tuple[str, float, float]]:
    """Univariate regression F statistic and p-value of each feature."""
    t = m.names.index(target)
    out = []
    for f in features:
        i = m.names.index(f)
        vx, vy, cxy = float(m.cov[i, i]), float(m.cov[t, t]), float(m.cov[i, t])
        if vx <= 0 or vy <= 0:
            out.append((f, 0.0, 1.0))
            continue
        r2 = min(1.0, cxy * cxy / (vx * vy))
        dof = m.n - 2
        fval = float("inf") if r2 >= 1.0 else r2 / (1.0 - r2) * dof
        out.append((f, float(fval), float(f_survival(fval, 1, dof))))
    return out


def kbest_mask(scores: Sequence[float], k: int) -> list[bool]:
    """The k largest scores; among equal scores the later feature wins."""
    order = sorted(range(len(scores)), key=lambda i: (scores[i], i))
    chosen = set(order[len(scores) - k:]) if k > 0 else set()
    return [i in chosen for i in range(len(scores))]


def ols_coefficients(m: Moments, features: Sequence[str], target: str) -> tuple[float, np.ndarray]:
    """Intercept and slopes of least squares with an intercept.

    Solved on the correlation scale and rescaled to the raw features, which
    keeps the system well conditioned when feature scales differ widely.
    """
    idx = [m.names.index(f) for f in features]
    t = m.names.index(target)
    sd = np.sqrt(np.diag(m.cov))
    sx = sd[idx]
    safe = np.where(sx > 0, sx, 1.0)
    corr = m.sub(idx) / np.outer(safe, safe)
    rhs = m.cov[idx, t] / safe
    beta_std = np.linalg.lstsq(corr, rhs, rcond=None)[0]
    beta = beta_std / safe
    intercept = m.mean[t] - float(np.dot(beta, m.mean[idx]))
    return intercept, beta


def ridge_coefficients(m: Moments, features: Sequence[str], target: str, penalty: float = 1.0) -> tuple[float, np.ndarray]:
    """Intercept and slopes that minimise the summed squared error plus ``penalty`` times the squared slopes."""
    idx, t = [m.names.index(f) for f in features], m.names.index(target)
    beta = np.linalg.solve(m.n * m.sub(idx) + penalty * np.eye(len(idx)), m.n * m.cov[idx, t])
    return float(m.mean[t] - beta @ m.mean[idx]), beta


def rfe_ranking(m: Moments, features: Sequence[str], target: str, n_select: int) -> list[int]:
    """Recursive elimination by smallest absolute raw coefficient.

    Survivors rank 1, the last feature removed ranks 2, the first removed
    ranks highest.
    """
    alive = list(features)
    rank = {f: 1 for f in features}
    removed = []
    while len(alive) > n_select:
        _, beta = ols_coefficients(m, alive, target)
        drop = alive[int(np.argmin(np.abs(beta)))]
        removed.append(drop)
        alive.remove(drop)
    for pos, f in enumerate(reversed(removed)):
        rank[f] = pos + 2
    return [int(rank[f]) for f in features]


@dataclass(frozen=True)
class LinearModel:
    features: tuple
    intercept: float
    coefficients: tuple

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], target: str) -> "LinearModel":
        m = moments(df, list(features) + [target])
        b0, beta = ols_coefficients(m, features, target)
        return cls(tuple(features), float(b0), tuple(float(b) for b in beta))

    def save(self, spark, path: str) -> str:
        """Store the fitted intercept and slopes as a small table."""
        from tablewright.sources import versioned

        rows = [("(intercept)", self.intercept)] + list(zip(self.features, self.coefficients))
        return versioned.write_version(spark.createDataFrame(rows, "term string, coefficient double"), path)

    def predict(self) -> Column:
        expr = F.lit(self.intercept)
        for f, b in zip(self.features, self.coefficients):
            expr = expr + F.lit(b) * F.col(f).cast("double")
        return expr


def select_kbest(df: DataFrame, features: Sequence[str], target: str, k: int) -> DataFrame:
    """Univariate F test of each feature against the target; the k best are selected."""
    m = moments(df, list(features) + [target])
    scores = f_scores(m, features, target)
    mask = kbest_mask([s[1] for s in scores], k)
    return df.sparkSession.createDataFrame(
        [(f, fv, pv, sel) for (f, fv, pv), sel in zip(scores, mask)],
        "feature string, f_value double, p_value double, selected boolean")


def rfe(df: DataFrame, features: Sequence[str], target: str, n_select: int) -> DataFrame:
    """Recursive feature elimination ranks (1 for the survivors)."""
    m = moments(df, list(features) + [target])
    r = rfe_ranking(m, features, target, n_select)
    return df.sparkSession.createDataFrame(
        [(f, rk, rk == 1) for f, rk in zip(features, r)], "feature string, rank int, selected boolean")


def feature_selection_report(df: DataFrame, features: Sequence[str], target: str, k: int,
                             n_select: int) -> DataFrame:
    """F scores with k-best selection next to elimination ranks, same rows."""
    m = moments(df, list(features) + [target])
    scores = f_scores(m, features, target)
    mask = kbest_mask([s[1] for s in scores], k)
    r = rfe_ranking(m, features, target, n_select)
    rows = [(f, fv, pv, sel, rk, rk == 1) for (f, fv, pv), sel, rk in zip(scores, mask, r)]
    return df.sparkSession.createDataFrame(
        rows, "feature string, f_value double, p_value double, kbest_selected boolean, rfe_rank int, "
              "rfe_selected boolean")


def ols_vs_baseline(df: DataFrame, features: Sequence[str], target: str, split: str = "split",
                    train_value: str = "train") -> tuple[DataFrame, LinearModel]:
    """Fit least squares on the train rows and score every set against the
    mean of that set's own target."""
    from tablewright.operators.evaluate import split_scores

    model = LinearModel.fit(df.where(F.col(split) == train_value), features, target)
    scored = df.withColumn("_yhat", model.predict())
    return split_scores(scored, split, target, "_yhat"), model
