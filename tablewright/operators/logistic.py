"""Logistic regression with a ridge penalty, fitted by Newton's method on the cluster.

Each step reads the rows once.  Tasks add up their share of the gradient and the
second derivatives, so only sums sized by the number of features reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 100


@dataclass(frozen=True)
class LogisticModel:
    """P(label = 1) = 1 / (1 + exp(-(intercept + weights . features)))."""

    features: tuple[str, ...]
    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], label: str, penalty: float = 1.0) -> LogisticModel:
        """Minimise the summed negative log-likelihood plus ``penalty`` / 2 times the squared weights.

        ``label`` holds 0 and 1, both of them; features hold no nulls.  The
        intercept is not penalised.
        """
        shrink = np.diag([0.0] + [penalty] * len(features))
        beta = np.zeros(len(features) + 1)
        n, loss, slope, bend = _sums(df, features, label, beta)
        if not 0 < (positive := n / 2 - slope[0]) < n:
            raise ValueError(f"{label} needs rows with 0 and with 1")
        beta[0] = np.log(positive / (n - positive))
        _, loss, slope, bend = _sums(df, features, label, beta)
        for _ in range(MAX_STEPS):
            step = np.linalg.solve(bend + shrink, slope + shrink @ beta)
            if np.abs(step).max() < 1e-10:
                return cls(tuple(features), float(beta[0]), tuple(beta[1:].tolist()))
            before = loss + beta @ shrink @ beta / 2
            while True:
                tried = beta - step
                _, loss, slope, bend = _sums(df, features, label, tried)
                # Halve a step that leads uphill, beyond what rounding explains.
                if loss + tried @ shrink @ tried / 2 <= before * (1 + 1e-12) or np.abs(step).max() < 1e-10:
                    break
                step = step / 2
            beta = tried
        raise ArithmeticError(f"no optimum within {MAX_STEPS} steps")

    def probability(self) -> Column:
        score = F.lit(self.intercept)
        for name, weight in zip(self.features, self.weights):
            score = score + F.lit(weight) * F.col(name)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))


def _sums(df: DataFrame, features: Sequence[str], label: str, beta: np.ndarray) -> tuple[float, float, np.ndarray, np.ndarray]:
    """Rows, negative log-likelihood, its gradient and its second derivatives at ``beta``."""
    names, size = list(features), len(beta)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 + size + size * size)
        for batch in batches:
            x = np.column_stack((np.ones(len(batch)), batch[names].to_numpy(float)))
            y, score = batch[label].to_numpy(float), x @ beta
            p = np.exp(-np.logaddexp(0, -score))
            total += np.concatenate((
                [len(batch), np.logaddexp(0, score).sum() - y @ score], x.T @ (p - y), ((x * (p * (1 - p))[:, None]).T @ x).ravel()))
        yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

    sums = np.zeros(2 + size + size * size)
    parts = df.select(*names, label).mapInPandas(add_up, "place int, value double")
    for row in parts.groupBy("place").agg(F.sum("value").alias("value")).collect():
        sums[row["place"]] = row["value"]
    return sums[0], sums[1], sums[2 : 2 + size], sums[2 + size :].reshape(size, size)


def log_loss(label: Column, probability: Column) -> Column:
    """Mean negative log-likelihood (natural log) of 0/1 labels."""
    return F.avg(-F.ln(F.when(label == 1, probability).otherwise(F.lit(1.0) - probability)))
