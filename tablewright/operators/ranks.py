"""Exact ranks, cumulative counts and quantiles without a single-task sort.

Ranks start from *value counts*: one row per (group, value) with a weight,
built by a grouped count whose map-side partial aggregation collapses
repeated values before the shuffle.  ``prefix_sums`` then gives every value
the total weight of the values ordered before it.  When no group holds more
than ``target_rows`` values a window per group does this; otherwise the
counts are range-partitioned into ordered chunks, each chunk is scanned
locally, and a small table of per-chunk offsets (one row per chunk and
group) finishes the sums.  No task ever holds more than about
``target_rows`` values, whatever the skew of the data.  Mid-ranks (for rank
correlation) and empirical CDFs (for the quantile scaler) use these sums.

Exact quantiles need only a few ranks per column, so they avoid shuffling
values at all: verified value brackets are narrowed with sketches until the
few values left can be counted (``exact_quantiles``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.missing import present_value
from tablewright.session import shared_root

TARGET_ROWS = 500_000


def long_numeric(df: DataFrame, cols: Sequence[str], group_col: str = "column") -> DataFrame:
    """Unpivot numeric columns to (column, value DOUBLE), present values only."""
    if not cols:
        raise ValueError("no columns")
    wide = df.select(*[present_value(df, c).cast("double").alias(c) for c in cols])
    long = wide.unpivot([], list(cols), group_col, "value")
    return long.where(F.col("value").isNotNull())


def value_counts(long: DataFrame, group: Sequence[str], value: str = "value", weight: str = "w") -> DataFrame:
    """Row count per (group, value)."""
    return long.groupBy(*group, value).agg(F.count(F.lit(1)).alias(weight))


def _order_exprs(order: Sequence[tuple[str, bool]]):
    return [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]


def prefix_sums(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[tuple[str, bool]],
    weight: str | None,
    out: str = "before",
    target_rows: int = TARGET_ROWS,
    group_rows: Sequence[int] | None = None,
) -> DataFrame:
    """Add ``out``: total ``weight`` (or row count) of rows ordered before.

    Rows must be unique on ``group`` plus the ``order`` columns, and order
    columns must not be null.  ``order`` lists (column, ascending) pairs.
    ``group_rows``, when the caller already knows them, are the row counts of
    the groups; otherwise one small job counts them.
    """
    group = list(group)
    wcol = F.col(weight) if weight else F.lit(1)
    if group_rows is None:
        sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
        stats = sizes.agg(F.max("n").alias("m"), F.sum("n").alias("t")).first()
    else:
        stats = {"m": max(group_rows, default=None), "t": sum(group_rows)}
    if stats["m"] is None:
        return df.withColumn(out, F.lit(0).cast("long" if not weight else df.schema[weight].dataType))
    if stats["m"] <= target_rows:
        win = (Window.partitionBy(*group) if group else Window.partitionBy())
        win = win.orderBy(*_order_exprs(order)).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out, F.coalesce(F.sum(wcol).over(win), F.lit(0)))
    return _ranged_prefix_sums(df, group, order, weight, out, stats["t"], target_rows)


def _ranged_prefix_sums(df, group, order, weight, out, total, target_rows):
    spark = df.sparkSession
    shared_root(spark)
    n_parts = max(2, math.ceil(total / target_rows))
    keys = [F.col(g).asc() for g in group] + _order_exprs(order)
    ranged = df.repartitionByRange(n_parts, *keys)
    wname = weight or "_one"
    if not weight:
        ranged = ranged.withColumn("_one", F.lit(1).cast("long"))
    wtype = ranged.schema[wname].dataType
    schema = T.StructType(ranged.schema.fields + [
        T.StructField("_pid", T.IntegerType(), False),
        T.StructField(out, wtype, False),
    ])
    sort_cols = group + [c for c, _ in order]
    ascending = [True] * len(group) + [a for _, a in order]

    def scan(batches):
        frames = list(batches)
        pid = TaskContext.get().partitionId()
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        if pdf.empty:
            return
        pdf = pdf.sort_values(sort_cols, ascending=ascending, kind="mergesort")
        w = pdf[wname]
        if group:
            csum = w.groupby([pdf[g] for g in group], sort=False, dropna=False).cumsum()
        else:
            csum = w.cumsum()
        pdf["_pid"] = np.int32(pid)
        pdf[out] = (csum - w).astype(w.dtype)
        yield pdf

    local = ranged.mapInPandas(scan, schema).checkpoint()
    totals = local.groupBy("_pid", *group).agg(F.sum(wname).alias("_t")).collect()
    totals.sort(key=lambda r: r["_pid"])
    running: dict[tuple, float] = {}
    offsets = []
    for r in totals:
        g = tuple(r[c] for c in group)
        before = running.get(g, 0)
        offsets.append((r["_pid"], *g, before))
        running[g] = before + r["_t"]
    off_schema = T.StructType(
        [T.StructField("_pid", T.IntegerType(), False)]
        + [df.schema[g] for g in group]
        + [T.StructField("_off", wtype, False)]
    )
    off_df = spark.createDataFrame(offsets, off_schema)
    joined = local.join(F.broadcast(off_df), ["_pid", *group], "inner")
    result = joined.withColumn(out, F.col(out) + F.col("_off")).drop("_pid", "_off")
    if not weight:
        result = result.drop("_one")
    return result.select(*df.columns, out)


def midranks(counts: DataFrame, group: Sequence[str], value: str = "value", weight: str = "w",
             out: str = "rank", target_rows: int = TARGET_ROWS) -> DataFrame:
    """Average 1-based rank of each value among its group's rows (ties share)."""
    below = prefix_sums(counts, group, [(value, True)], weight, "_below", target_rows)
    return below.withColumn(out, F.col("_below") + (F.col(weight) + F.lit(1)) / F.lit(2.0)).drop("_below")


# Grid of sketch points per bracket round, sketch accuracy, and the number of
# values that all brackets together may gather in one pass for exact selection.
GRID = 1000
SKETCH_ACCURACY = 10_000
GATHER_ROWS = 100_000


def _grid_probs() -> list[float]:
    return [j / GRID for j in range(GRID + 1)]


def _bracket(grid: list, q: int, m: int) -> tuple[float | None, float | None, int]:
    """Values around local rank ``q`` of ``m`` values, from a sketch grid,
    with the number of rows the bracket is expected to hold."""
    slack = 2.0 / SKETCH_ACCURACY + 1.0 / GRID
    f = (q + 0.5) / m
    lo_j = math.floor((f - slack) * GRID)
    hi_j = math.ceil((f + slack) * GRID)
    lo = grid[lo_j] if lo_j >= 0 else None
    hi = grid[hi_j] if hi_j <= GRID else None
    expected = int(m * (min(hi_j, GRID) - max(lo_j, 0)) / GRID) + 1
    return lo, hi, expected


def exact_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    target_rows: int = TARGET_ROWS,
) -> dict[str, list[float | None]]:
    """Quantiles by linear interpolation at rank (n-1)p over present values.

    Matches numpy/pandas ``linear`` interpolation and SQL ``quantile_cont``.

    Each needed rank is located by narrowing a value bracket.  The first
    pass counts and sketches every column; every later pass scans the data
    once, counting the values below each bracket and sketching those inside
    it, so only fixed-size sketches are shuffled, never the values.  A pass
    shrinks a bracket about a thousandfold; once a bracket holds its share of
    ``GATHER_ROWS`` values or fewer, they are counted and the exact value at
    the rank is chosen.  Brackets are always checked against true counts, so
    a sketch that misses costs another pass, never a wrong result.
    """
    cols = list(cols)
    long = long_numeric(df, cols)
    first = {r["column"]: r for r in long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", _grid_probs(), SKETCH_ACCURACY).alias("g")).collect()}
    totals = {c: (first[c]["n"] if c in first else 0) for c in cols}
    targets: dict[tuple[str, int], tuple] = {}
    for c in cols:
        n = totals[c]
        for p in probs:
            if n == 0:
                continue
            pos = (n - 1) * p
            for r in {int(math.floor(pos)), int(math.ceil(pos))}:
                targets[(c, r)] = _bracket(list(first[c]["g"]), r, n)
    values = _locate(df.sparkSession, long, targets, totals)
    result: dict[str, list[float | None]] = {}
    for c in cols:
        n = totals[c]
        vals = []
        for p in probs:
            if n == 0:
                vals.append(None)
                continue
            pos = (n - 1) * p
            lo_r, hi_r = int(math.floor(pos)), int(math.ceil(pos))
            a, b = values[(c, lo_r)], values[(c, hi_r)]
            frac = pos - lo_r
            vals.append(a + (b - a) * frac if frac else a)
        result[c] = vals
    return result


def _locate(spark, long: DataFrame, targets: dict, totals: dict) -> dict[tuple[str, int], float]:
    """Value at each (column, rank) target, narrowing brackets until small.

    A target is (lo, hi, expected values between them).  Neighbouring ranks
    mostly share a bracket, which is then scanned once for both.  Small brackets
    are gathered: values below are counted and values inside are counted per
    value, which both verifies the bracket and selects the exact value.  Larger
    ones are first counted; a rank that falls on ``lo`` or ``hi`` is found, and
    only the values strictly between them are sketched.  So every pass shrinks a
    bracket, however often its end values occur, and one pass never gathers
    much more than ``GATHER_ROWS`` values in all.
    """
    found: dict[tuple[str, int], float] = {}
    active = dict(targets)
    v, lo_col, hi_col = F.col("value"), F.col("lo"), F.col("hi")
    below = lo_col.isNotNull() & (v < lo_col)
    above = hi_col.isNotNull() & (v > hi_col)
    on_lo = lo_col.isNotNull() & (v == lo_col)
    on_hi = hi_col.isNotNull() & (v == hi_col) & ~on_lo
    between = ~(below | above | on_lo | on_hi)
    while active:
        shared: dict[tuple, list[int]] = {}
        expected: dict[tuple, int] = {}
        for (c, r), (lo, hi, rows) in active.items():
            shared.setdefault((c, lo, hi), []).append(r)
            expected[c, lo, hi] = min(rows, expected.get((c, lo, hi), rows))
        brackets = list(shared)
        room = max(1, GATHER_ROWS // len(brackets))
        bounds = spark.createDataFrame([(i, *b) for i, b in enumerate(brackets)], "tid int, column string, lo double, hi double")
        scanned = long.join(F.broadcast(bounds), "column")
        small = [i for i, b in enumerate(brackets) if expected[b] <= room]
        large = [i for i, b in enumerate(brackets) if expected[b] > room]
        active = {}
        if small:
            counts: dict[int, list] = {i: [] for i in small}
            picked = scanned.where(F.col("tid").isin(small) & ~above)
            for row in picked.groupBy("tid", F.when(~below, v).alias("v")).agg(F.count(F.lit(1)).alias("w")).collect():
                counts[row["tid"]].append((row["v"], row["w"]))
            for i in small:
                c, lo, hi = brackets[i]
                before = sum(w for value, w in counts[i] if value is None)
                inside = sorted(x for x in counts[i] if x[0] is not None)
                ends = before + np.cumsum([w for _, w in inside], dtype=np.int64)
                for r in shared[brackets[i]]:
                    at = int(np.searchsorted(ends, r, side="right"))
                    if r < before:
                        active[c, r] = (None, lo, totals[c])
                    elif at == len(inside):
                        active[c, r] = (hi, None, totals[c])
                    else:
                        found[c, r] = inside[at][0]
        if large:
            sized = {row["tid"]: row for row in scanned.where(F.col("tid").isin(large)).groupBy("tid").agg(
                *[F.count_if(x).alias(n) for n, x in (("below", below), ("lo", on_lo), ("between", between), ("hi", on_hi))]).collect()}
            refine: dict[int, list[int]] = {}
            for i in large:
                c, lo, hi = brackets[i]
                ends = np.cumsum([sized[i][n] for n in ("below", "lo", "between", "hi")])
                for r in shared[brackets[i]]:
                    if r < ends[0]:
                        active[c, r] = (None, lo, totals[c])
                    elif r < ends[1]:
                        found[c, r] = lo
                    elif r >= ends[3]:
                        active[c, r] = (hi, None, totals[c])
                    elif r >= ends[2]:
                        found[c, r] = hi
                    elif sized[i]["between"] <= room:
                        active[c, r] = (lo, hi, sized[i]["between"])
                    else:
                        refine.setdefault(i, []).append(r)
            if refine:
                sketches = scanned.where(F.col("tid").isin(list(refine)) & between).groupBy("tid").agg(
                    F.approx_count_distinct(v, 0.05).alias("k"),
                    F.percentile_approx(v, _grid_probs(), SKETCH_ACCURACY).alias("g")).collect()
                for sketch in sketches:
                    i = sketch["tid"]
                    c, lo, hi = brackets[i]
                    for r in refine[i]:
                        if sketch["k"] <= room:
                            active[c, r] = (lo, hi, 0)
                            continue
                        rank = r - sized[i]["below"] - sized[i]["lo"]
                        new_lo, new_hi, rows = _bracket(list(sketch["g"]), rank, sized[i]["between"])
                        active[c, r] = (lo if new_lo is None else new_lo, hi if new_hi is None else new_hi, rows)
    return found


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10_000
) -> dict[str, list[float | None]]:
    """Sketch-based quantiles in one pass; rank error about n/accuracy.

    The columns are unpivoted so that one sketch per column is built and
    merged, keeping the generated code small whatever the column count.
    """
    cols = list(cols)
    got = {r["column"]: list(r["q"]) for r in long_numeric(df, cols).groupBy("column").agg(
        F.percentile_approx("value", list(probs), accuracy).alias("q")).collect()}
    return {c: got.get(c, [None] * len(probs)) for c in cols}
