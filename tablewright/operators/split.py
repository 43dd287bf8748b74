"""Exact, repeatable train/validate/test splits.

Rows are ordered by a seeded 64-bit hash of their key (ties by the key), and
each set takes an exact number of rows of that order: the first stage holds
out ``n - floor((1 - test) n)`` rows, the second holds out
``m - floor((1 - validate) m)`` of the remaining ``m``.  The order depends only
on the seed and the keys, never on partitioning.

No task sorts a whole table or class.  Hashes are spread evenly, so the place of
a cut is known up to chance; counting passes narrow it down until few rows are
left around it, and only those are ranked.  Two cut rows per class reach the
driver, and every row is labelled by comparing it with them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows around a cut that are ranked to find it.
BUCKET_ROWS = 50_000


def _kept(held_out: float, n: int) -> int:
    """Rows of ``n`` that stay when a share is held out, by the share as written in decimals."""
    return math.floor((1 - Fraction(str(held_out))) * n)


def stage_sizes(n: int, test: float = 0.2, validate: float = 0.3) -> tuple[int, int, int]:
    """(train, validate, test) row counts for ``n`` rows."""
    n_test = n - _kept(test, n)
    m = n - n_test
    n_val = m - _kept(validate, m)
    return m - n_val, n_val, n_test


def _largest_remainder(total: int, weights: dict, order: Sequence) -> dict:
    """Integer shares of ``total`` proportional to ``weights``, each within 1."""
    wsum = sum(weights.values())
    if wsum == 0:
        return {k: 0 for k in weights}
    exact = {k: Fraction(total * weights[k], wsum) for k in weights}
    base = {k: math.floor(exact[k]) for k in weights}
    rest = total - sum(base.values())
    ranked = sorted(order, key=lambda k: (-(exact[k] - base[k]), order.index(k)))
    for k in ranked[:rest]:
        base[k] += 1
    return base


def stratified_sizes(class_counts: dict, test: float = 0.2, validate: float = 0.3) -> dict:
    """Per class (train, validate, test), proportional at both stages."""
    order = sorted(class_counts, key=lambda k: (k is None, str(k)))
    for k, v in class_counts.items():
        if v < 2:
            raise ValueError(f"class {k!r} has {v} row; every class needs at least 2")
    n = sum(class_counts.values())
    _, _, n_test = stage_sizes(n, test, validate)
    tests = _largest_remainder(n_test, class_counts, order)
    remain = {k: class_counts[k] - tests[k] for k in class_counts}
    m = n - n_test
    n_val = m - _kept(validate, m)
    vals = _largest_remainder(n_val, remain, order)
    return {k: (remain[k] - vals[k], vals[k], tests[k]) for k in class_counts}


@dataclass
class _Cut:
    """Hashes between which the row at place ``want`` of a class lies, and the rows before and between them."""

    group: object
    number: int
    want: int
    low: int
    high: int
    before: int
    rows: int

    def probes(self) -> tuple[int, int]:
        """Hashes that very likely enclose the cut closely."""
        share, spread = (self.want - self.before + 0.5) / self.rows, 4 / math.sqrt(self.rows)
        return tuple(self.low + int((self.high - self.low) * min(1.0, max(0.0, share + x))) for x in (-spread, spread))

    def narrow(self, probes: tuple[int, int], counts: tuple[int, int]) -> None:
        """Take the part that holds the cut, given the rows below each probe."""
        edges = [self.low, *probes, self.high]
        below = [self.before, *counts, self.before + self.rows]
        k = next(i for i in (0, 1, 2) if self.want < below[i + 1])
        self.low, self.high, self.before, self.rows = edges[k], edges[k + 1], below[k], below[k + 1] - below[k]


def _cut_rows(base: DataFrame, grp: str, keys: Sequence[str], cuts: list[_Cut]) -> dict:
    """(hash, keys) of the row at each cut, by class and number of the cut."""
    spark, kind = base.sparkSession, base.schema[grp].dataType.simpleString()

    def near(rows: list[tuple], columns: str) -> DataFrame:
        table = F.broadcast(spark.createDataFrame(rows, f"_g {kind}, _i int, {columns}"))  # two rows for each class
        return base.join(table, F.col(grp).eqNullSafe(F.col("_g")))

    while wide := [c for c in cuts if c.rows > BUCKET_ROWS and c.high - c.low > 1]:
        probes = {(c.group, c.number): c.probes() for c in wide}
        counted = near([(*k, *v) for k, v in probes.items()], "_a long, _b long").groupBy("_g", "_i").agg(
            F.count_if(F.col("_h") < F.col("_a")).alias("a"), F.count_if(F.col("_h") < F.col("_b")).alias("b")).collect()
        counts = {(r["_g"], r["_i"]): (r["a"], r["b"]) for r in counted}
        for c in wide:
            c.narrow(probes[c.group, c.number], counts[c.group, c.number])
    around = near([(c.group, c.number, c.low, c.high, c.want - c.before + 1) for c in cuts], "_a long, _b long, _place long")
    order = Window.partitionBy("_g", "_i").orderBy("_h", *keys)
    ranked = around.where("_h >= _a and _h <= _b").withColumn("_r", F.row_number().over(order)).where("_r = _place")
    return {(r["_g"], r["_i"]): (r["_h"], *(r[f"_k{i}"] for i in range(len(keys))))
            for r in ranked.select("_g", "_i", "_h", *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).collect()}


def assign_split(
    df: DataFrame,
    keys: Sequence[str],
    seed: int = 1349,
    test: float = 0.2,
    validate: float = 0.3,
    stratify: str | None = None,
    out: str = "split",
) -> DataFrame:
    """Add ``out`` in {'train', 'validate', 'test'} with exact set sizes.

    With ``stratify`` every class is split on its own with proportional
    sizes at both stages.  Keys must be unique.
    """
    keys = list(keys)
    spark = df.sparkSession
    grp = stratify or "_all"
    base = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]))
    if not stratify:
        base = base.withColumn("_all", F.lit(0))
    counts = base.groupBy(grp).agg(F.count(F.lit(1)).alias("_rows")).collect()
    class_counts = {r[grp]: r["_rows"] for r in counts}
    if stratify:
        sizes = stratified_sizes(class_counts, test, validate)
    else:
        sizes = {k: stage_sizes(v, test, validate) for k, v in class_counts.items()}
    cuts = [_Cut(g, i, want, -(1 << 63), (1 << 63) - 1, 0, class_counts[g])
            for g, (train, valid, _) in sizes.items() for i, want in enumerate((train, train + valid)) if want < class_counts[g]]
    found = _cut_rows(base, grp, keys, cuts) if cuts else {}
    place = F.struct("_h", *keys)
    if stratify:
        names = ["_h", *keys]
        kinds = ", ".join(f"_{i}_{j} {base.schema[c].dataType.simpleString()}" for i in (0, 1) for j, c in enumerate(names))
        rows = [(g, *(x for i in (0, 1) for x in found.get((g, i), [None] * len(names)))) for g in sizes]
        table = spark.createDataFrame(rows, f"_g {base.schema[grp].dataType.simpleString()}, {kinds}")
        base = base.join(F.broadcast(table), F.col(grp).eqNullSafe(F.col("_g")))  # null is a class like others
        ends = [F.struct(*[F.col(f"_{i}_{j}") for j in range(len(names))]) for i in (0, 1)]
        before = [F.col(f"_{i}_0").isNull() | (place < ends[i]) for i in (0, 1)]
    else:
        before = [_before(base, place, keys, found.get((0, i))) for i in (0, 1)]
    label = F.when(before[0], "train").when(before[1], "validate").otherwise("test")
    return base.select(*df.columns, label.alias(out))


def _before(base: DataFrame, place: Column, keys: Sequence[str], cut: tuple | None) -> Column:
    """Whether a row lies before a cut; without one all do."""
    if cut is None:
        return F.lit(True)
    return place < F.struct(*[F.lit(v).cast(base.schema[c].dataType) for c, v in zip(["_h", *keys], cut)])
