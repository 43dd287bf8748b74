"""Groups of similar rows: k-means over whole-numbered columns.

Rows with equal values are one weighted point.  Sums of whole numbers are exact
in any order and random draws depend on the point alone, so the same rows and
seed give the same segments however the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.binning import value_ranges
from tablewright.session import work_dir
from tablewright.sources.cache import save_table

MAX_ROUNDS = 200
#: Segments are settled when no centre moves farther, in units of a column's range.
SETTLED = 2e-3


@dataclass(frozen=True)
class Segments:
    """Centres in the columns' own units, and each column's range."""

    columns: tuple[str, ...]
    spans: tuple[float, ...]
    centres: tuple[tuple[float, ...], ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], k: int, seed: int, starts: int = 8) -> Segments:
        """The best of ``starts`` groupings of all rows into ``k`` segments, fewer if there are fewer points.

        ``columns`` hold whole numbers without nulls, and count in units of their range.
        """
        columns = list(columns)
        points = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
        points = save_table(points, work_dir(df.sparkSession, "segments/points", fresh=True))
        ranges = value_ranges(points, columns)
        if ranges[columns[0]][0] is None:
            return cls(tuple(columns), (1.0,) * len(columns), ())
        spans = np.array([(hi - lo) or 1.0 for lo, hi in (ranges[c] for c in columns)])
        centres: list[list[np.ndarray]] = [[] for _ in range(starts)]
        for number in range(k):
            for start, point in _draw(points, columns, spans, centres, seed + number).items():
                centres[start].append(point)
        for number in range(MAX_ROUNDS):
            sums = _members(points, columns, spans, centres)
            moved, emptied = 0.0, []
            for start, own in enumerate(centres):
                for j, old in enumerate(own):
                    n, total = sums.get((start, j), (0, None))
                    if not n:
                        emptied.append((start, j))
                        continue
                    own[j] = total / n
                    moved = max(moved, float(np.linalg.norm((own[j] - old) / spans)))
            for start, j in emptied:
                # An empty segment starts anew at a point far from the others.
                rest = [own if i == start else None for i, own in enumerate(centres)]
                rest[start] = [c for i, c in enumerate(centres[start]) if i != j]
                centres[start][j] = _draw(points, columns, spans, rest, seed + k + number)[start]
            if moved <= SETTLED and not emptied:
                break
        # The farther the centres lie apart, by weight, the closer their members are.
        spread = [sum(float((s[1] / spans) @ (s[1] / spans)) / s[0] for (i, _), s in sorted(sums.items()) if i == start)
                  for start in range(starts)]
        best = centres[int(np.argmax(spread))]
        return cls(tuple(columns), tuple(spans.tolist()), tuple(sorted(tuple(c.tolist()) for c in best)))

    def number(self) -> Column:
        """The nearest segment, from 1."""
        squares = [sum(((F.col(c) - F.lit(x)) / F.lit(s)) ** 2 for c, x, s in zip(self.columns, centre, self.spans))
                   for centre in self.centres]
        if not squares:
            return F.lit(None).cast("int")
        return F.array_position(F.array(*squares), F.array_min(F.array(*squares))).cast("int")


def _squares(x: np.ndarray, centres: list[np.ndarray], spans: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centre."""
    return np.stack([(((x - c) / spans) ** 2).sum(axis=1) for c in centres], axis=1)


def _chance(x: np.ndarray, seed: int) -> np.ndarray:
    """An even number between 0 and 1 for every point, from its values and the seed."""
    state = np.full(len(x), seed, np.uint64)
    for column in x.astype(np.int64).astype(np.uint64).T:
        state = (state ^ column) * np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(29)
        state *= np.uint64(0xBF58476D1CE4E5B9)
        state ^= state >> np.uint64(32)
    return ((state >> np.uint64(11)).astype(float) + 0.5) / 2**53


def _draw(points: DataFrame, columns: list[str], spans: np.ndarray, centres: list, seed: int) -> dict[int, np.ndarray]:
    """One more centre for each start that isn't None: a point by chance, likelier the farther it is from the others."""

    def race(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, n = batch[columns].to_numpy(float), batch["_n"].to_numpy(float)
            for start, own in enumerate(centres):
                if own is None or not len(x):
                    continue
                weight = n * (_squares(x, own, spans).min(axis=1) if own else 1.0)
                with np.errstate(divide="ignore"):
                    time = -np.log(_chance(x, seed * 1009 + start)) / weight
                first = np.lexsort((*x.T[::-1], time))[0]
                if np.isfinite(time[first]):
                    yield pd.DataFrame({"start": [start], "time": [time[first]], "point": [x[first]]})

    found = points.mapInPandas(race, "start int, time double, point array<double>")
    first = found.groupBy("start").agg(F.min(F.struct("time", "point")).alias("first"))
    return {r["start"]: np.array(r["first"]["point"]) for r in first.collect()}


def _members(points: DataFrame, columns: list[str], spans: np.ndarray, centres: list) -> dict[tuple[int, int], tuple[int, np.ndarray]]:
    """Number of rows and sum of their values nearest to each centre of each start."""
    names = [f"_s{i}" for i in range(len(columns))]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, n = batch[columns].to_numpy(np.int64), batch["_n"].to_numpy(np.int64)
            for start, own in enumerate(centres):
                segment = _squares(x, own, spans).argmin(axis=1)
                sums = pd.DataFrame(np.column_stack((n, x * n[:, None])), columns=["n", *names]).groupby(segment).sum()
                yield sums.reset_index(names="segment").assign(start=start)

    kinds = ", ".join(f"{c} long" for c in ["start", "segment", "n", *names])
    sums = points.mapInPandas(assign, kinds).groupBy("start", "segment").agg(*[F.sum(c).alias(c) for c in ["n", *names]])
    return {(r["start"], r["segment"]): (r["n"], np.array([float(r[c]) for c in names])) for r in sums.collect()}
