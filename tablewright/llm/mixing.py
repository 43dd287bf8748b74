"""Mixing sources to target weights along a curriculum."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.storage import read, saved

#: Characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source are summed in cells of about this many rows.
CELL_ROWS = 4096
PLAN = ("size", "source_size", "target", "copies", "positions")


def word_count(text: str) -> F.Column:
    """Words of a text column; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: Sequence[int], weights: Sequence[float], limit: float) -> list[float]:
    """Share the sum of ``sizes`` by weight, no source getting over ``limit`` times its size.

    What a full source can't take is shared among the others by weight again.
    """
    targets, left = [0.0] * len(sizes), float(sum(sizes))
    free = sorted(range(len(sizes)), key=lambda i: limit * sizes[i] / weights[i])
    weight = float(sum(weights))
    for i in free:
        targets[i] = min(limit * sizes[i], left * weights[i] / weight)
        left -= targets[i]
        weight -= weights[i]
    return targets


def rising_and_falling(rank: int) -> tuple[float, float]:
    """Weights 1, 2, 3 in turn: the first even, the second growing over the run, the third fading."""
    return [(1.0, 1.0), (1.0, 3.0), (4.5, 1.5)][rank % 3]


def plan_mix(docs: DataFrame, schedule: Callable[[int], tuple[float, float]] = rising_and_falling, limit: float = 3.0) -> DataFrame:
    """Decide how often and when in training every document is read.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  ``schedule`` gives each
    source, by its rank in code point order with null last, its weight at the
    start and at the end of training; in between it changes evenly.  The
    integral of that weight sets the source's share of all words.  Documents of
    a source stand in a fixed random order; a pass over them repeats until the
    source's target is met, the last pass ending at the document nearest to it.
    A copy's position is the time at which the source's cumulative demand
    reaches it.

    Adds ``size`` (words), ``source_size``, ``target``, ``copies`` (0 to the
    limit) and ``positions`` (from 0 to 1, one per copy).  Columns of those
    names in ``docs`` are replaced.  Texts without words count 0 and are read
    like their neighbours.  Reruns agree; an empty table gives no rows.
    """
    docs = docs.drop(*PLAN)
    key = F.xxhash64(F.col("doc_id").cast("string"), "text")
    facts = saved(docs.select("source", key.alias("key"), word_count("text").alias("size")), "sizes")
    # One row per source: the schedule is itself a setting per source.
    found = facts.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    ends = [schedule(i) for i in range(len(found))]
    targets = share_targets([r["size"] for r in found], [(a + b) / 2 for a, b in ends], limit)
    plan = []
    for row, (a, b), target in zip(found, ends, targets, strict=True):
        ratio = min(limit, target / row["size"]) if row["size"] else 0.0
        bits = max(0, math.ceil(math.log2(max(1, row["rows"] / CELL_ROWS))))
        whole = int(ratio + 1e-9)
        extra = max(0.0, target - whole * row["size"])
        plan.append((row["source"], row["size"], target, whole, extra, a, b, bits))
    sources = docs.sparkSession.createDataFrame(
        plan, "s string, source_size long, target double, whole int, extra double, w0 double, w1 double, bits int"
    )
    cell = F.when(F.col("bits") == 0, F.lit(0)).otherwise(
        F.expr("shiftrightunsigned(key, 64 - greatest(bits, 1))")
    ).cast("long").alias("cell")
    celled = facts.join(sources, F.col("source").eqNullSafe(F.col("s"))).select("s", "extra", cell, "key", "size")
    before = Window.partitionBy("s").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = saved(
        celled.groupBy("s", "extra", "cell").agg(F.sum("size").alias("cell_size"))
        .withColumn("before", F.coalesce(F.sum("cell_size").over(before), F.lit(0))), "cells",
    )
    # The last pass ends within one cell of a source: only that cell's rows are put in order.
    last = cells.where((F.col("before") <= F.col("extra")) & (F.col("extra") < F.col("before") + F.col("cell_size")))
    last = last.select(F.col("s").alias("t"), F.col("cell").alias("last_cell"), "before")
    unsigned = F.col("key").bitwiseXOR(F.lit(-(1 << 63)))
    running = Window.partitionBy("s").orderBy(unsigned).rowsBetween(Window.unboundedPreceding, -1)
    at_end = celled.join(last, F.col("s").eqNullSafe(F.col("t")) & (F.col("cell") == F.col("last_cell")))
    at_end = at_end.withColumn("begin", F.col("before") + F.coalesce(F.sum("size").over(running), F.lit(0)))
    stops = at_end.where(F.col("begin") + F.col("size") / 2 <= F.col("extra")).groupBy("s", "last_cell").agg(F.max(unsigned).alias("stop"))
    stops = last.select("t", "last_cell").join(
        stops.select(F.col("s").alias("u"), "stop"), F.col("t").eqNullSafe(F.col("u")), "left"
    ).select("t", "last_cell", "stop")
    sources = F.broadcast(sources.join(stops, F.col("s").eqNullSafe(F.col("t")), "left").drop("t"))

    rows = docs.select(F.struct(*docs.columns).alias("doc"), "source", word_count("text").alias("size"), key.alias("key"))
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("s"))).withColumn("cell", cell)
    cells = cells.select(F.col("s").alias("v"), F.col("cell").alias("c"), "before", "cell_size")
    rows = rows.join(cells, F.col("s").eqNullSafe(F.col("v")) & (F.col("cell") == F.col("c")))
    again = (F.col("extra") > 0) & (F.col("last_cell").isNull() | (F.col("cell") < F.col("last_cell")) | (
        (F.col("cell") == F.col("last_cell")) & F.coalesce(unsigned <= F.col("stop"), F.lit(False))))
    copies = F.col("whole") + again.cast("int")
    within = F.expr("cast(shiftrightunsigned(shiftleft(key, bits), 11) as double) / 9007199254740992D")
    place = F.col("before") + within * F.col("cell_size")
    rows = rows.withColumns({"copies": copies, "place": place})
    each = F.transform(
        F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array().cast("array<int>")),
        _position,
    )
    return rows.select("doc.*", "size", "source_size", "target", "copies", each.alias("positions"))


def _position(turn: F.Column) -> F.Column:
    """Time at which a source's demand reaches a document in its pass ``turn``.

    Demand grows with a weight that moves evenly from w0 to w1, so the time
    solves a quadratic equation.
    """
    done = F.coalesce((turn * F.col("source_size") + F.col("place")) / F.nullif(F.col("target"), F.lit(0.0)), F.lit(0.0))
    area = F.least(F.lit(1.0), done) * (F.col("w0") + F.col("w1"))
    root = F.sqrt(F.col("w0") * F.col("w0") + (F.col("w1") - F.col("w0")) * area)
    return F.least(F.lit(1.0), area / (F.col("w0") + root))


def training_order(planned: DataFrame) -> DataFrame:
    """The documents of a plan, each copy a row, in order of training position.

    Returns the columns the plan was made from.  The rows are sorted across
    partitions: the first file holds what is read first.
    """
    columns = [c for c in planned.columns if c not in PLAN]
    copies = planned.select(*columns, F.explode("positions").alias("position"))
    return copies.orderBy("position").select(*columns)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words the training mix takes from every row of ``documents``, against its source's target.

    The whole mix is stored in order of training, and what it takes is counted there.
    """
    docs = read(spark, root, "documents").select("doc_id", "text", "source")
    planned = plan_mix(docs.withColumn("content", F.xxhash64("text")))
    mix = saved(training_order(planned), "mix")
    document = F.struct("doc_id", "source", "content").alias("document")
    reads = mix.groupBy(document).agg(F.count(F.lit(1)).alias("reads"))
    # Equal rows are read equally often, so they are counted together and dealt out again.
    rows = planned.groupBy(document, "size", "source_size", "target", "positions").agg(F.count(F.lit(1)).alias("rows"))
    taken = F.col("size") * F.coalesce(F.col("reads") / F.col("rows"), F.lit(0)).cast("long")
    found = rows.join(reads, "document", "left").withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return found.select("document.doc_id", "size", "source_size", "target", taken.alias("taken"), "positions")
