"""Equal-width bins: histograms and binned counts for many columns at once.

Bin edges come from one min/max pass.  A second pass turns the columns into
(column, value) rows and counts them by bin, so the data is read twice in total
and only counts are shuffled, whatever the number of columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.missing import present_value


def value_ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum present value of each column, in one pass."""
    row = df.agg(*[
        agg(present_value(df, c).cast("double")).alias(f"{k}{i}")
        for i, c in enumerate(cols) for k, agg in (("lo", F.min), ("hi", F.max))
    ]).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}


def equal_width_edges(lo: float, hi: float, bins: int, closed: str) -> list[float]:
    """Edges lo + i*(hi-lo)/bins.  A zero range is widened first.

    ``closed='left'`` widens a zero range to lo-0.5 .. hi+0.5.  ``closed='right'``
    widens it by 0.1% of each end (0.001 for a zero end).
    """
    if hi == lo:
        if closed == "left":
            lo, hi = lo - 0.5, hi + 0.5
        else:
            lo = lo - (0.001 * abs(lo) if lo != 0 else 0.001)
            hi = hi + (0.001 * abs(hi) if hi != 0 else 0.001)
    return [lo + i * (hi - lo) / bins for i in range(bins + 1)]


def bin_index(x: Column, edges: Sequence[float | Column | None], closed: str) -> Column:
    """1-based bin of ``x``: left-closed bins (last closed on both sides), or
    right-closed bins (first closed on both sides)."""
    inner = edges[1:-1]
    if closed == "left":
        hits = [F.when(x >= F.lit(e), 1).otherwise(0) for e in inner]
    else:
        hits = [F.when(x > F.lit(e), 1).otherwise(0) for e in inner]
    return sum(hits, F.lit(1)) if hits else F.lit(1)


def histograms(
    df: DataFrame,
    cols: Sequence[str],
    bins: int = 10,
    closed: str = "left",
    ranges: Mapping[str, tuple[float | None, float | None]] | None = None,
    lower_shift: bool = False,
) -> DataFrame:
    """(column, bin, lower, upper, count) for each column and bin 1..bins.

    Empty bins are kept; a column without present values gives no rows.
    ``lower_shift`` reports the first bin's lower edge moved down by 0.1% of
    the range, as interval labels of right-closed binning do; a column with one
    value has no range and keeps its edge.
    """
    cols = list(cols)
    ranges = dict(ranges or value_ranges(df, cols))
    edges = {c: equal_width_edges(*ranges[c], bins, closed) for c in cols if ranges[c][0] is not None}
    counts = {}
    if edges:
        inner = [f"e{k}" for k in range(1, bins)]
        table = df.sparkSession.createDataFrame([(str(i), *edges[c][1:-1]) for i, c in enumerate(cols) if c in edges],
                                                ", ".join(["i string", *[f"{e} double" for e in inner]]))
        wide = df.select(*[present_value(df, c).cast("double").alias(str(i)) for i, c in enumerate(cols)])
        long = wide.unpivot([], wide.columns, "i", "x").where(F.col("x").isNotNull()).join(F.broadcast(table), "i")
        b = bin_index(F.col("x"), [None, *[F.col(e) for e in inner], None], closed)
        counts = {(int(r["i"]), r["b"]): r["n"] for r in long.groupBy("i", b.alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    for i, c in enumerate(cols):
        if c not in edges:
            continue
        e = edges[c]
        for k in range(1, bins + 1):
            lower = e[k - 1]
            if lower_shift and k == 1 and ranges[c][0] < ranges[c][1]:
                lower = e[0] - 0.001 * (e[-1] - e[0])
            rows.append((c, k, lower, e[k], counts.get((i, k), 0)))
    return df.sparkSession.createDataFrame(
        rows, "column string, bin int, lower double, upper double, count bigint"
    )
