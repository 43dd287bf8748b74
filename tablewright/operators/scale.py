"""Feature scaling and one-hot encoding with fit/transform semantics.

Scalers are fitted on one frame (normally the train set) and applied to any
frame as literal arithmetic, so holdout rows never influence the fit.  Nulls
pass through; a zero spread divides by 1.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.missing import present_value
from tablewright.operators import ranks
from tablewright.operators.relational import bounded_broadcast, fact_join
from tablewright.session import work_dir
from tablewright.sources.cache import save_table


def _affine(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    out = {}
    for c, (center, spread) in params.items():
        x = present_value(df, c).cast("double")
        if center is None:
            out[c] = x
        else:
            out[c] = (x - F.lit(center)) / F.lit(spread if spread else 1.0)
    return df.withColumns(out)


@dataclass(frozen=True)
class MinMaxScaler:
    """(x - min) / (max - min) with the fitted range; a zero range divides by 1."""

    ranges: dict

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> "MinMaxScaler":
        row = df.agg(*[f(present_value(df, c).cast("double")).alias(f"{k}{i}")
                       for i, c in enumerate(cols) for k, f in (("lo", F.min), ("hi", F.max))]).first()
        return cls({c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)})

    def transform(self, df: DataFrame) -> DataFrame:
        return _affine(df, {c: (lo, (hi - lo) if lo is not None else None) for c, (lo, hi) in self.ranges.items()})


@dataclass(frozen=True)
class StandardScaler:
    """(x - mean) / population standard deviation; zero deviation divides by 1."""

    moments: dict

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> "StandardScaler":
        row = df.agg(*[f(present_value(df, c).cast("double")).alias(f"{k}{i}")
                       for i, c in enumerate(cols) for k, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
        return cls({c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)})

    def transform(self, df: DataFrame) -> DataFrame:
        return _affine(df, dict(self.moments))


@dataclass(frozen=True)
class RobustScaler:
    """(x - median) / (q3 - q1) with exact quartiles; zero IQR divides by 1."""

    quartiles: dict

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> "RobustScaler":
        return cls(ranks.exact_quantiles(df, cols, [0.25, 0.5, 0.75]))

    def transform(self, df: DataFrame) -> DataFrame:
        return _affine(df, {c: (q[1], (q[2] - q[0]) if q[0] is not None else None)
                            for c, q in self.quartiles.items()})


@dataclass(frozen=True)
class QuantileScaler:
    """Position in the fitted distribution: F(x) = (#{v < x} + #{v <= x}) / 2N.

    The fitted state is a value-count table per column (a DataFrame), not a
    driver-side array; ``transform`` evaluates F exactly for every row by
    ranking the row values among the fitted values with the distributed
    prefix sums and joining the result back on (value).
    """

    counts: DataFrame
    totals: dict
    cols: tuple

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> "QuantileScaler":
        counts = ranks.value_counts(ranks.long_numeric(df, cols), ["column"])
        totals = {r["column"]: r["n"] for r in counts.groupBy("column").agg(F.sum("w").alias("n")).collect()}
        return cls(counts, totals, tuple(cols))

    def transform(self, df: DataFrame) -> DataFrame:
        cols = list(self.cols)
        queries = ranks.long_numeric(df, cols).select("column", "value").distinct() \
            .withColumn("w", F.lit(0).cast("long"))
        merged = self.counts.unionByName(queries).groupBy("column", "value").agg(F.sum("w").alias("w"))
        below = ranks.prefix_sums(merged, ["column"], [("value", True)], "w", "below")
        n = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(float(self.totals.get(c, 0))))])
        cdf = below.select("column", "value",
                           ((F.col("below") * 2 + F.col("w")) / (F.lit(2.0) * n[F.col("column")])).alias("u"))
        # Every column's join reads the stored positions instead of ranking the values again.
        cdf = save_table(cdf, work_dir(df.sparkSession, "value_positions", fresh=True))
        tables = [cdf.where(F.col("column") == c).select(F.col("value").alias(f"_v{i}"), F.col("u").alias(f"_u{i}"))
                  for i, c in enumerate(cols)]
        out = df
        for i, c in enumerate(cols):
            out = out.withColumn(f"_v{i}", present_value(out, c).cast("double"))
        for i, (c, t, plain) in enumerate(zip(cols, bounded_broadcast(tables), tables)):
            if t is plain:
                # Too many distinct values to broadcast: a shuffle join that
                # isolates values shared by very many rows.
                joined = fact_join(out, t, f"_v{i}", "left")
            else:
                joined = out.join(t, f"_v{i}", "left")
            out = joined.withColumn(c, F.col(f"_u{i}")).drop(f"_v{i}", f"_u{i}")
        return out.select(*df.columns)


#: Levels that a column may have to be encoded; each becomes a column.
MAX_LEVELS = 10_000


def one_hot(
    df: DataFrame,
    cols: Sequence[str],
    drop_first: bool = True,
    keep_source: bool = False,
    levels: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Indicator columns ``<col>_<level>`` (INT 0/1) for sorted present levels.

    The first level is dropped when ``drop_first``; a null gives all zeros.
    Levels that ``levels`` does not name for a column are found in one distinct
    pass over all such columns.  A column with more than ``MAX_LEVELS`` is an error.
    """
    cols = list(cols)
    if not cols:
        return df
    known = {c: [str(v) for v in (levels or {}).get(c, ())] for c in cols}
    unknown = [c for c in cols if c not in (levels or {})]
    if unknown:
        long = df.select(*[F.col(c).cast("string").alias(c) for c in unknown]).unpivot([], unknown, "column", "level")
        for r in long.where(F.col("level").isNotNull()).distinct().limit(MAX_LEVELS * len(unknown) + 1).collect():
            known[r["column"]].append(r["level"])
        for c in unknown:
            if len(known[c]) > MAX_LEVELS:
                raise ValueError(f"{c} has more than {MAX_LEVELS} levels, too many for a column each")
    out = df
    lower = {n.lower() for n in df.columns}
    for c in cols:
        numeric = isinstance(df.schema[c].dataType, T.NumericType)
        lv = sorted(known[c], key=float if numeric else None)
        if drop_first:
            lv = lv[1:]
        names = [f"{c}_{v}" for v in lv]
        for name in names:
            if name.lower() in lower:
                raise ValueError(f"indicator name {name!r} collides with an existing column")
            lower.add(name.lower())
        out = out.withColumns({name: F.col(c).cast("string").eqNullSafe(F.lit(v)).cast("int")
                               for v, name in zip(lv, names)})
    if not keep_source:
        out = out.drop(*cols)
    return out


def fit_on_train(df: DataFrame, cols: Sequence[str], scaler_cls, split_col: str = "split",
                 train_value: str = "train"):
    """Fit ``scaler_cls`` on the train rows only and apply it to every row."""
    fitted = scaler_cls.fit(df.where(F.col(split_col) == train_value), cols)
    return fitted.transform(df), fitted


def scale_compare(train: DataFrame, cols: Sequence[str], scaler_cls=MinMaxScaler, bins: int = 10) -> DataFrame:
    """Histograms of ``cols`` before and after scaling (the scaler fitted on
    ``train`` itself), long form with a ``stage`` column."""
    from tablewright.operators.binning import histograms

    fitted = scaler_cls.fit(train, cols)
    before = histograms(train, cols, bins, "left")
    after = histograms(fitted.transform(train), cols, bins, "left")
    return before.withColumn("stage", F.lit("before")).unionByName(after.withColumn("stage", F.lit("after"))) \
        .select("column", "stage", "bin", "lower", "upper", "count")
