"""Spearman's rank correlation of many columns at once, each pair over its complete rows.

A column has one rank per row for each *pattern* of missing values it is
compared with, since only rows where both columns are present count.  Columns
that are missing in the same rows share a pattern, so a few ranks per cell serve
all pairs and no row is repeated for each pair.

Approximate quantiles cut every column into narrow ranges.  Counting the rows on
and between these edges gives exact ranks for values on an edge, which includes
every frequent value.  Only the values between edges are sorted, a few ranges
in a task, and sent back to their rows.  There the products of all pairs are
added up as matrices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.missing import present_value
from tablewright.operators import ranks
from tablewright.session import work_dir
from tablewright.sources.cache import save_table

#: Rows whose products are added up together, as a power of two.
BLOCK_BITS = 14


def rank_correlations(df: DataFrame, cols: Sequence[str], target_rows: int = ranks.TARGET_ROWS,
                      edges: int = ranks.GRID) -> dict[tuple[int, int], tuple[int, float | None]]:
    """(complete rows, rho) of each pair of column positions; rho is null for a constant column.

    About ``target_rows`` ranks are found in one task at a time, from ranges that
    hold about one in ``edges`` of a column's values.
    """
    pairs = list(combinations(range(len(cols)), 2))
    if not pairs:
        return {}
    names = [f"_v{i}" for i in range(len(cols))]
    rows = df.select(F.monotonically_increasing_id().alias("_id"),
                     *[present_value(df, c).cast("double").alias(n) for c, n in zip(cols, names)])
    rows = save_table(rows, work_dir(df.sparkSession, "rank_correlation", fresh=True))  # numbers stay with their rows
    both = _rows_in_common(rows, names)
    first = [next(j for j in range(i + 1) if both[i, i] == both[i, j] == both[j, j]) for i in range(len(cols))]
    patterns = sorted(set(first))
    of = [patterns.index(j) for j in first]
    grid = ranks.approx_quantiles(rows, names, [j / edges for j in range(edges + 1)], ranks.SKETCH_ACCURACY)
    cuts = [np.unique([x for x in grid[n] if x is not None]).astype(float) for n in names]
    counts = _range_counts(rows, names, cuts, patterns)
    products, squares = _rank_products(rows, names, cuts, counts, patterns, of, both, target_rows)
    out = {}
    for i, j in pairs:
        n = int(both[i, j])
        ab, aa, bb = products[i, j], squares[i, of[j]], squares[j, of[i]]
        out[i, j] = (n, max(-1.0, min(1.0, float(ab / math.sqrt(aa * bb)))) if n >= 2 and aa > 0 and bb > 0 else None)
    return out


def _totals(parts: DataFrame, size: int) -> np.ndarray:
    """Sum of ``s`` for every number ``k`` below ``size``."""
    got = parts.groupBy("k").agg(F.sum("s").alias("s")).toPandas()
    out = np.zeros(size, dtype=got["s"].dtype if len(got) else float)
    out[got["k"]] = got["s"]
    return out


def _rows_in_common(rows: DataFrame, names: list[str]) -> np.ndarray:
    """How many rows hold both columns, for any two."""
    def count(frames):
        total = np.zeros((len(names), len(names)))
        for pdf in frames:
            there = pdf[names].notna().to_numpy(dtype=float)
            total += there.T @ there
        yield pd.DataFrame({"k": np.arange(total.size), "s": total.ravel().astype(np.int64)})

    return _totals(rows.select(names).mapInPandas(count, "k long, s long"), len(names) ** 2).reshape(len(names), -1)


def _range_counts(rows: DataFrame, names: list[str], cuts: list[np.ndarray], patterns: list[int]) -> list[np.ndarray]:
    """Per column and pattern the rows in each range: below the first edge, on it, up to the next, and so on."""
    sizes = [2 * len(c) + 1 for c in cuts]
    starts = np.concatenate([[0], np.cumsum(sizes)]) * len(patterns)

    def count(frames):
        total = np.zeros(starts[-1], dtype=np.int64)
        for pdf in frames:
            values = pdf[names].to_numpy(dtype=float)
            there = ~np.isnan(values)
            for i, edge in enumerate(cuts):
                place = np.searchsorted(edge, values[:, i], "left") + np.searchsorted(edge, values[:, i], "right")
                for g, p in enumerate(patterns):
                    at = starts[i] + g * sizes[i]
                    total[at:at + sizes[i]] += np.bincount(place[there[:, i] & there[:, p]], minlength=sizes[i])
        k = np.flatnonzero(total)
        yield pd.DataFrame({"k": k, "s": total[k]})

    total = _totals(rows.select(names).mapInPandas(count, "k long, s long"), int(starts[-1]))
    return [total[starts[i]:starts[i + 1]].reshape(len(patterns), -1) for i in range(len(names))]


def _rank_products(rows, names, cuts, counts, patterns, of, both, target_rows) -> tuple[np.ndarray, np.ndarray]:
    """Sums over the rows of each pair's centred ranks multiplied, then of each column's squared, by pattern."""
    k, n_patterns = len(names), len(patterns)
    before = [np.cumsum(c, axis=1) - c for c in counts]
    on_edge = [b + (c + 1) / 2 for b, c in zip(before, counts)]
    # Neighbouring ranges are sorted together as long as they hold few values.
    between = [np.where(np.arange(c.shape[1]) % 2 == 0, c[of[i]], 0) for i, c in enumerate(counts)]
    ends = np.cumsum(np.concatenate(between)) // max(1, target_rows // n_patterns)
    part = np.split(ends, np.cumsum([len(b) for b in between])[:-1])
    words = [patterns[g:g + 62] for g in range(0, n_patterns, 62)]
    seen = [f"_s{w}" for w in range(len(words))]
    found = [f"_r{g}" for g in range(n_patterns)]

    def cells(frames):
        for pdf in frames:
            ids, values = pdf["_id"].to_numpy(), pdf[names].to_numpy(dtype=float)
            there = ~np.isnan(values)
            bits = [there[:, w] @ (1 << np.arange(len(w), dtype=np.int64)) for w in words]
            for i, edge in enumerate(cuts):
                place = np.searchsorted(edge, values[:, i], "left") + np.searchsorted(edge, values[:, i], "right")
                at = np.flatnonzero(there[:, i] & (place % 2 == 0))
                if len(at):
                    yield pd.DataFrame({"_part": part[i][place[at]], "_id": ids[at], "_c": np.int32(i), "_place": place[at].astype(np.int32),
                                        "_v": values[at, i], **{s: b[at] for s, b in zip(seen, bits)}})

    def rank(pdf):
        pdf = pdf.sort_values(["_c", "_v"], ignore_index=True)
        c, place, v = pdf["_c"].to_numpy(), pdf["_place"].to_numpy(), pdf["_v"].to_numpy()
        new_range = np.concatenate([[True], (c[1:] != c[:-1]) | (place[1:] != place[:-1])])
        new_value = new_range | np.concatenate([[True], v[1:] != v[:-1]])
        range_start = np.flatnonzero(new_range)[np.cumsum(new_range) - 1]
        value_no = np.cumsum(new_value) - 1
        bounds = np.append(np.flatnonzero(new_value), len(v))
        offsets = [before[i][:, p] for i, p in zip(c[new_range], place[new_range])]
        offsets = np.array(offsets)[np.cumsum(new_range) - 1]
        out = {"_id": pdf["_id"], "_c": c}
        for g, name in enumerate(found):
            has = pdf[seen[g // 62]].to_numpy() >> (g % 62) & 1
            below = np.concatenate([[0], np.cumsum(has)])
            low, high = below[bounds[value_no]], below[bounds[value_no + 1]]
            out[name] = offsets[:, g] + (low + high + 1) / 2 - below[range_start]
        return pd.DataFrame(out)

    def multiply(_, pdf, ranked):
        pdf = pdf.sort_values("_id")
        values = pdf[names].to_numpy(dtype=float)
        there = ~np.isnan(values)
        got = np.zeros((k, n_patterns, len(pdf)))
        for i, edge in enumerate(cuts):
            place = np.searchsorted(edge, values[:, i], "left") + np.searchsorted(edge, values[:, i], "right")
            got[i][:, there[:, i]] = on_edge[i][:, place[there[:, i]]]
        if len(ranked):
            at = np.searchsorted(pdf["_id"].to_numpy(), ranked["_id"].to_numpy())
            got[ranked["_c"].to_numpy(), :, at] = ranked[found].to_numpy()
        products, squares = np.zeros((k, k)), np.zeros((k, n_patterns))
        members = [[i for i in range(k) if of[i] == g] for g in range(n_patterns)]
        for g, p in enumerate(patterns):
            for h, q in enumerate(patterns):
                use, middle = there[:, p] & there[:, q], (both[p, q] + 1) / 2
                a, b = got[members[g], h][:, use] - middle, got[members[h], g][:, use] - middle
                products[np.ix_(members[g], members[h])] = a @ b.T
                squares[members[g], h] = (a * a).sum(axis=1)
        both_sums = np.concatenate([products.ravel(), squares.ravel()])
        return pd.DataFrame({"k": np.arange(len(both_sums)), "s": both_sums})

    kinds = ", ".join(["_part long, _id long, _c int, _place int, _v double", *[f"{s} long" for s in seen]])
    ranked = rows.mapInPandas(cells, kinds).groupBy("_part").applyInPandas(
        rank, ", ".join(["_id long, _c int", *[f"{r} double" for r in found]]))
    block = F.shiftright("_id", BLOCK_BITS).alias("_block")
    parts = rows.groupBy(block).cogroup(ranked.groupBy(block)).applyInPandas(multiply, "k long, s double")
    sums = _totals(parts, k * (k + n_patterns))
    return sums[:k * k].reshape(k, k), sums[k * k:].reshape(k, n_patterns)
