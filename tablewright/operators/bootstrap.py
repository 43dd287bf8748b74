"""Bootstrap intervals of group means, all groups and resamples in one pass.

A resample gives every row a weight that is Poisson distributed with mean 1, as
drawing rows with replacement does.  Weights come from a seeded hash of the row's
key, so the same rows and seed give the same intervals in any order and layout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.missing import present_value

RESAMPLES = 1000
#: Rows weighed in one task; a level with more is weighed in several.
PART_ROWS = 100_000
#: Weights held at once.
BLOCK = 1 << 22

# Poisson weights with mean 1 by sixteen bits of chance.
_WEIGHTS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(float)


def _weights(keys: np.ndarray, first: int, count: int, seed: int) -> np.ndarray:
    """Weights of every key in the resamples from ``first`` on; both are multiples of four."""
    state = keys[:, None] ^ ((np.arange(first // 4, (first + count) // 4).astype(np.uint64) + np.uint64(seed << 20)) * np.uint64(0x9E3779B97F4A7C15))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(factor)
    state ^= state >> np.uint64(31)
    return _WEIGHTS[np.ascontiguousarray(state).view(np.uint16)]


def _resampled(keys: np.ndarray, values: np.ndarray, starts: np.ndarray, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each group of rows, which begin at ``starts``, the weights and weighted values of all resamples."""
    weight, total = np.zeros((2, len(starts), RESAMPLES))
    step = min(RESAMPLES, max(4, BLOCK // len(keys) // 4 * 4))
    for first in range(0, RESAMPLES, step):
        w = _weights(keys, first, min(step, RESAMPLES - first), seed)
        weight[:, first : first + step] = np.add.reduceat(w, starts)
        total[:, first : first + step] = np.add.reduceat(w * values[:, None], starts)
    return zip(weight, total)


def mean_intervals(df: DataFrame, columns: Sequence[str], target: str, key: str, seed: int = 1349, share: float = 0.95) -> DataFrame:
    """Mean of ``target`` for every level of every column, with a bootstrap interval.

    Returns ``column``, ``level`` (as text), ``n``, ``mean``, ``ci_low`` and ``ci_high``, over rows where
    the column and the target are present.  ``key`` tells rows apart.  Only a
    level's number of rows decides into how many tasks it is split.
    """
    cells = df.select(F.xxhash64(key).alias("key"), present_value(df, target).cast("double").alias("value"),
                      *[present_value(df, c).cast("string").alias(c) for c in columns]).where("value is not null")
    cells = cells.unpivot(["key", "value"], list(columns), "column", "level").where("level is not null")
    sizes = cells.groupBy("column", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.min("value").alias("least"), F.max("value").alias("most"))
    parts = cells.groupBy("column").count().agg(F.sum("count")).first()[0] or 0
    buckets = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(parts / PART_ROWS))
    # A level's rows lie in one bucket, those of a large one in as many as there are.
    large = sizes.where(F.col("n") > PART_ROWS).select("column", "level", F.lit(True).alias("large"))
    spread = cells.join(F.broadcast(large), ["column", "level"], "left")  # at most cells / PART_ROWS levels
    bucket = F.pmod(F.xxhash64("column", "level", F.when(F.col("large"), F.pmod("key", F.lit(buckets)))), F.lit(buckets))

    def weigh(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["column", "level", "key", "value"], ignore_index=True)
        names = rows[["column", "level"]]
        starts = np.flatnonzero((names != names.shift()).any(axis=1))
        sums = _resampled(rows["key"].to_numpy().astype(np.uint64), rows["value"].to_numpy(), starts, seed)
        weight, total = zip(*sums)
        return names.iloc[starts].assign(weight=weight, total=total)

    def interval(name: tuple, sums: pd.DataFrame) -> pd.DataFrame:
        weight, total = np.sum(sums["weight"].to_list(), axis=0), np.sum(sums["total"].to_list(), axis=0)
        means = total[weight > 0] / weight[weight > 0]
        low, high = np.quantile(means, [(1 - share) / 2, (1 + share) / 2])
        return pd.DataFrame({"column": [name[0]], "level": [name[1]], "ci_low": [low], "ci_high": [high]})

    sums = spread.select("column", "level", "key", "value", bucket.alias("bucket")).groupBy("bucket").applyInPandas(
        lambda rows: weigh(rows.drop(columns="bucket")), "column string, level string, weight array<double>, total array<double>")
    found = sums.groupBy("column", "level").applyInPandas(interval, "column string, level string, ci_low double, ci_high double")
    # Rounding may carry a mean of equal values past them.
    low, high = (F.greatest("least", F.least("most", c)).alias(c) for c in ("ci_low", "ci_high"))
    return sizes.join(found, ["column", "level"]).select("column", "level", "n", "mean", low, high)
