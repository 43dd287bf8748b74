"""Texts that repeat themselves: runs of words with a period, found and collapsed.

A run is a stretch of words in which every word equals the one a period before
it.  Texts are recompressed: equal neighbours become one block, then pairs of
neighbours become one symbol, by turns, until one symbol is left.  Equal
stretches of words get equal symbols apart from their edges, so the levels tell
how far two places agree in steps that grow with the logarithm of the length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.storage import text_batches
from tablewright.llm.textvec import mix

#: A run repeats its period so often, and has so many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6

#: Bytes of text searched together; a longer text is searched by itself.
SEARCH_BYTES = 1 << 20


class Level(NamedTuple):
    """Symbols, where their blocks start (and the end), and the block of each symbol."""

    symbols: np.ndarray
    edges: np.ndarray
    block: np.ndarray
    pairs: bool

    def mirrored(self) -> Level:
        return Level(self.symbols[::-1], len(self.symbols) - self.edges[::-1], self.block[-1] - self.block[::-1], self.pairs)


def recompress(symbols: np.ndarray) -> list[Level]:
    """Levels of the grammar, from the words up; ``symbols`` are below 2**31."""
    levels, fresh, turn = [], int(symbols.max()) + 1, 0
    while len(symbols) > 1:
        pairs, turn = bool(turn % 2), turn + 1
        if pairs:
            left = mix(symbols.astype(np.uint64) + np.uint64(turn << 40)) & np.uint64(1) == 0
            inside = left[:-1] & ~left[1:]
        else:
            inside = symbols[1:] == symbols[:-1]
        if not inside.any():
            continue
        first = np.flatnonzero(np.concatenate(([True], ~inside)))
        edges = np.append(first, len(symbols))
        sizes = np.diff(edges)
        made = np.flatnonzero(sizes > 1)
        second = symbols[first[made] + 1] if pairs else sizes[made]
        kinds, names = np.unique((symbols[first[made]] << 32) | second, return_inverse=True)
        levels.append(Level(symbols, edges, np.repeat(np.arange(len(first)), sizes), pairs))
        symbols = symbols[first]
        symbols[made] = fresh + names
        fresh += len(kinds)
    return levels


def agreement(levels: Sequence[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal symbols from the different places ``a`` and ``b`` on, for each pair of places.

    Every pair must meet a difference before the end.  Both places climb while
    blocks start at both; where they differ, they go down to the first
    different word.
    """
    i, j = a.copy(), b.copy()
    height = np.zeros(len(a), np.int64)
    live = np.arange(len(a))
    for depth, (symbols, edges, block, _) in enumerate(levels):
        if not len(live):
            break
        x, y = i[live], j[live]
        same = symbols[x] == symbols[y]
        p, q = block[x], block[y]
        step = np.minimum(edges[p + 1] - x, edges[q + 1] - y)
        step[~same | ((edges[p] == x) & (edges[q] == y))] = 0
        x, y = x + step, y + step
        p, q = block[x], block[y]
        up = (edges[p] == x) & (edges[q] == y) & (symbols[x] == symbols[y])
        height[live] = depth
        i[live], j[live] = np.where(up, p, x), np.where(up, q, y)
        live = live[up]
    height[live] = len(levels)
    for depth in range(int(height.max(initial=0)) - 1, -1, -1):
        symbols, edges, _, pairs = levels[depth]
        down = np.flatnonzero(height > depth)
        p, q = i[down], j[down]
        x, y = edges[p], edges[q]
        step = 1 if pairs else np.minimum(edges[p + 1] - x, edges[q + 1] - y)
        step = np.where(symbols[x] == symbols[y], step, 0)
        i[down], j[down] = x + step, y + step
    return i - a


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of the longest possible runs, by start and period.

    ``words`` holds texts with a symbol of its own before the first and after
    each; longer texts come first, ``lengths`` are their words.  Any run of at
    least four periods holds four equal words at neighbouring multiples of its
    period.  Only from such places is the run's whole extent asked for.
    """
    ends = np.cumsum(lengths + 1) + 1
    found, levels, back = [np.zeros((0, 3), np.int64)], None, None
    until, period = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    low, most = 1, int(lengths.max(initial=0)) // LEAST_REPEATS
    while low <= most:
        places, steps = [], []
        for q in range(low, min(2 * low - 1, most) + 1):
            texts = np.searchsorted(-lengths, -LEAST_REPEATS * q, side="right")
            grid = words[: ends[texts - 1] : q]
            same = grid[1:] == grid[:-1]
            at = np.flatnonzero(same[2:] & same[1:-1] & same[:-2]) * q
            if len(at):
                # A multiple of the period inside a known run brings nothing new.
                at = at[(q % period[at] != 0) | (at + 3 * q >= until[at])]
                places.append(at)
                steps.append(np.full(len(at), q))
        low *= 2
        if not sum(map(len, places)):
            continue
        if levels is None:
            levels = recompress(words)
            back = [x.mirrored() for x in levels]
        a, q = np.concatenate(places), np.concatenate(steps)
        last = len(words) - 1
        start, end = a - agreement(back, last - a - q, last - a) + 1, a + q + agreement(levels, a, a + q)
        keep = end - start >= np.maximum(LEAST_WORDS, LEAST_REPEATS * q)
        new = np.unique(np.column_stack((start, end, q))[keep], axis=0)
        found.append(new)
        for s, e, q in new.tolist():
            if e - s > until[s] - s:
                until[s:e], period[s:e] = e, q
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a period have the same extent: the smallest stays.
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
    """Runs (start, length, period) of each text, and the text with every run cut to one period."""
    split = [x.split() for x in texts]
    order = sorted(range(len(split)), key=lambda k: -len(split[k]))
    lengths = np.array([len(split[k]) for k in order], np.int64)
    total = int(lengths.sum())
    symbols, ids, at = np.arange(total, total + total + len(order) + 1), {}, 1
    starts = np.zeros(len(split), np.int64)
    numbers = count()
    for k in order:
        starts[k], n = at, len(split[k])
        symbols[at : at + n] = np.fromiter(map(ids.setdefault, split[k], numbers), np.int64, n)
        at += n + 1
    runs = find_runs(symbols, lengths)
    for words, start in zip(split, starts.tolist()):
        first, last = np.searchsorted(runs[:, 0], (start, start + len(words)))
        own = runs[first:last] - (start, start, 0)
        if len(own):
            cut = np.zeros(len(words) + 1, np.int64)
            np.add.at(cut, own[:, 0] + own[:, 2], 1)
            np.add.at(cut, own[:, 1], -1)
            words = [w for w, inside in zip(words, np.cumsum(cut).tolist()) if not inside]
        yield np.column_stack((own[:, 0], own[:, 1] - own[:, 0], own[:, 2])), b" ".join(words)


def _collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        size = np.cumsum([len(x) for x in batch["text"]]) // SEARCH_BYTES
        for _, part in batch.groupby(size, sort=False):
            runs, texts = zip(*_search(part["text"].tolist()))
            yield pd.DataFrame({
                "doc_id": part["doc_id"].to_numpy(), "start": [x[:, 0] for x in runs], "length": [x[:, 1] for x in runs],
                "period": [x[:, 2] for x in runs], "collapsed": texts})


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find all runs of repeating words and cut each to its first period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  Words are
    parted by ASCII white space.  A run has at least six words and four times its
    period, and is as long as its period holds.  Returns ``doc_id``, ``runs``
    (``start``, ``length`` and ``period`` in words, by start and period) and
    ``collapsed``, the remaining words joined by single spaces.  A null text
    counts as empty; repeated rows each get their result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = text_batches(docs).select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    found = texts.mapInPandas(
        _collapse, f"doc_id {kind}, start array<long>, length array<long>, period array<long>, collapsed binary")
    return found.select("doc_id", F.arrays_zip("start", "length", "period").alias("runs"),
                        F.col("collapsed").cast("string").alias("collapsed"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and checksums of all runs and of the collapsed text, by document."""
    def rank(a, b):
        longer = a["length"] - b["length"]
        order = F.when(longer != 0, -longer).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(order).cast("int")

    top = F.get(F.array_sort("runs", rank), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.lit(1000) * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
