"""Regression scores against the mean baseline, in one aggregate pass each."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def error_sums(df: DataFrame, y: str, yhat: str) -> dict[str, float]:
    """n, SSE, ESS and the baseline SSE from one pass.

    ``ESS = n * (var_pop(yhat) + (mean(yhat) - mean(y))^2)`` and the baseline
    ``SSE = n * var_pop(y)`` use Spark's numerically stable moments.
    """
    r = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col(y) - F.col(yhat)) * (F.col(y) - F.col(yhat))).alias("sse"),
        F.var_pop(yhat).alias("vh"), F.avg(yhat).alias("mh"), F.avg(y).alias("my"),
        F.var_pop(y).alias("vy"),
    ).first()
    n = r["n"]
    if not n:
        return {"n": 0, "SSE": None, "ESS": None, "BSSE": None}
    ess = n * (r["vh"] + (r["mh"] - r["my"]) ** 2)
    return {"n": n, "SSE": float(r["sse"]), "ESS": ess, "BSSE": n * r["vy"]}


def _metrics(sse: float | None, n: int) -> dict[str, float | None]:
    if sse is None or not n:
        return {"SSE": None, "MSE": None, "RMSE": None}
    return {"SSE": sse, "MSE": sse / n, "RMSE": math.sqrt(sse / n)}


#: Errors that differ by less than this share are equal: they are sums of rounded squares.
TIE = 1e-9


def _lower_on_all(model: dict[str, float | None], base: dict[str, float | None]) -> bool:
    """Whether the model's error is strictly lower on every metric; a tie is not."""
    return all(model[k] is not None and base[k] - model[k] > TIE * base[k] for k in ("SSE", "MSE", "RMSE"))


def regression_errors(df: DataFrame, y: str = "y", yhat: str = "yhat") -> DataFrame:
    """SSE, ESS, TSS (= SSE + ESS, as defined for in-sample OLS), MSE, RMSE."""
    s = error_sums(df, y, yhat)
    m = _metrics(s["SSE"], s["n"])
    tss = s["SSE"] + s["ESS"] if s["SSE"] is not None else None
    rows = [("SSE", m["SSE"]), ("ESS", s["ESS"]), ("TSS", tss), ("MSE", m["MSE"]), ("RMSE", m["RMSE"])]
    return df.sparkSession.createDataFrame(rows, "metric string, model_metrics double")


def baseline_mean_errors(df: DataFrame, y: str = "y") -> DataFrame:
    """Errors of predicting the mean of ``y`` for every row."""
    r = df.agg(F.count(F.lit(1)).alias("n"), F.var_pop(y).alias("v")).first()
    m = _metrics(r["n"] * r["v"] if r["n"] else None, r["n"])
    return df.sparkSession.createDataFrame(list(m.items()), "metric string, baseline_metrics double")


def better_than_baseline(df: DataFrame, y: str = "y", yhat: str = "yhat") -> DataFrame:
    """Model and baseline side by side; better only if strictly lower on all three."""
    s = error_sums(df, y, yhat)
    model, base = _metrics(s["SSE"], s["n"]), _metrics(s["BSSE"], s["n"])
    better = _lower_on_all(model, base)
    rows = [(k, model[k], base[k], better) for k in ("SSE", "MSE", "RMSE")]
    return df.sparkSession.createDataFrame(
        rows, "metric string, model_metrics double, baseline_metrics double, model_better boolean")


def residuals(df: DataFrame, keys, y: str = "y", yhat: str = "yhat") -> DataFrame:
    """Prediction and residual y - yhat per row, keyed by ``keys``."""
    return df.select(*keys, F.col(yhat), (F.col(y) - F.col(yhat)).alias("residual"))


def prediction_series(df: DataFrame, keys, x: str, y: str = "y", yhat: str = "yhat") -> DataFrame:
    """Actual and predicted value of every row against ``x``, keyed by ``keys``: the points of a prediction plot."""
    return df.select(*keys, x, y, yhat)


def split_scores(df: DataFrame, split: str, y: str, yhat: str) -> DataFrame:
    """Model and own-mean baseline errors per set, one grouped pass."""
    g = df.groupBy(split).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col(y) - F.col(yhat)) * (F.col(y) - F.col(yhat))).alias("sse"),
        F.var_pop(y).alias("vy"),
    ).collect()
    rows = []
    for r in sorted(g, key=lambda r: str(r[split])):
        model, base = _metrics(float(r["sse"]), r["n"]), _metrics(r["n"] * r["vy"], r["n"])
        better = _lower_on_all(model, base)
        rows += [(r[split], k, model[k], base[k], better) for k in ("SSE", "MSE", "RMSE")]
    return df.sparkSession.createDataFrame(
        rows, "split string, metric string, model_metrics double, baseline_metrics double, better boolean")
