"""Joining documents by the Jaccard similarity of their word n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.components import components
from tablewright.llm.storage import read, saved, text_batches
from tablewright.llm.textvec import chunks, shingles, word_hashes
from tablewright.operators.relational import bounded_broadcast

WORDS = 5
#: Prefix tries, and hashes on the longest path of each.
TREES, DEPTH = 16, 8
#: Longest run of entries with a common prefix that is thinned out by signatures before texts are compared.
RUN = 1024
#: Texts of a candidate group, and their bytes, that meet those of another block in one task.
BLOCK, BLOCK_BYTES = 512, 4 << 20
#: Columns of the matrices that count shared n-grams.
COLUMNS = 4096
_DRAW = np.random.default_rng(20_240_501)
_FACTOR = (_DRAW.integers(0, 1 << 32, (TREES * DEPTH, 1)) | 1).astype(np.uint32)
_SHIFT = _DRAW.integers(0, 1 << 32, (TREES * DEPTH, 1)).astype(np.uint32)


def prefix_depth(threshold: float, recall: float) -> int:
    """Longest prefix that pairs at the threshold share in at least one trie with the wanted recall."""
    for depth in range(DEPTH, 1, -1):
        if 1 - (1 - threshold**depth) ** TREES >= recall:
            return depth
    return 1


def minhash(grams: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set of n-grams."""
    low = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTOR), 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(low), 2048):
        np.minimum(least, (_FACTOR * low[start : start + 2048] + _SHIFT).min(axis=1), out=least)
    return least


@F.pandas_udf(T.BinaryType())
def _signature(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Two bytes of each minimum, for the tries, then one byte of each, for estimates; null without words."""
    for texts in batches:
        out: list = [None] * len(texts)
        for start, held in chunks(texts.tolist()):
            words, bounds = word_hashes(held)
            for i in range(len(held)):
                if bounds[i] < bounds[i + 1]:
                    least = minhash(shingles(words[bounds[i] : bounds[i + 1]], WORDS))
                    mixed = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
                    out[start + i] = mixed.astype(">u2").tobytes() + mixed.astype(np.uint8).tobytes()
        yield pd.Series(out)


def _gram_sets(texts: list[str]) -> list[np.ndarray]:
    """All distinct n-gram hashes of each text, in order."""
    sets = []
    for _, held in chunks(texts):
        words, bounds = word_hashes(held)
        sets += [shingles(words[bounds[i] : bounds[i + 1]], WORDS) for i in range(len(held))]
    return sets


def shared_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of values that each set in ``left`` shares with each in ``right`` (places in ``sets``)."""
    _, column, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    # Values of a single set are shared with none.
    common = held_by[column] > 1
    owner, column = owner[common], (np.cumsum(held_by > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared, values = np.zeros((len(left), len(right))), int((held_by > 1).sum())
    for start in range(0, values, COLUMNS):
        own = slice(*np.searchsorted(column, (start, start + COLUMNS)))
        held = np.zeros((len(sets), min(COLUMNS, values - start)), dtype=np.float32)
        held[owner[own], column[own] - start] = 1
        shared += held[left] @ held[right].T
    return shared


def _roots(near: np.ndarray) -> np.ndarray:
    """The first row that links lead to from each row of a symmetric link matrix."""
    roots, free = np.arange(len(near)), np.ones(len(near), dtype=bool)
    for root in range(len(near)):
        ahead = [root] if free[root] else []
        free[root] = False
        while ahead:
            found = np.flatnonzero(near[ahead.pop()] & free)
            free[found], roots[found] = False, root
            ahead.extend(found)
    return roots


def _compare(threshold: float):
    """The task that compares every text of one block with every text of another, or of the same."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets = _gram_sets(rows["text"].tolist())
        left, right = (np.flatnonzero(rows["block"] == rows[side]) for side in ("low", "high"))
        sizes, shared = np.array([len(x) for x in sets]), shared_counts(sets, left, right)
        near = np.zeros((len(rows), len(rows)), dtype=bool)
        near[np.ix_(left, right)] = shared / (sizes[left][:, None] + sizes[right] - shared) >= threshold
        near |= near.T
        np.fill_diagonal(near, False)
        some, nodes = near.any(axis=1), rows["node"].to_numpy()
        return pd.DataFrame({"node": nodes, "near": near @ rows["copies"].to_numpy(), "to": nodes[_roots(near)]})[some]

    return compare


def _spanning_links(nodes: np.ndarray, signatures: np.ndarray, least: float) -> list[tuple[int, int]]:
    """The likeliest links that hold a run together: its maximum spanning forest by estimated similarity."""
    size = len(nodes)
    if size == 2:
        return [(0, 1)] if (signatures[0] == signatures[1]).mean() >= least else []
    links, best, by = [], np.full(size, -1.0), np.zeros(size, dtype=np.int64)
    now, free = 0, np.ones(size, dtype=bool)
    for _ in range(size - 1):
        free[now] = False
        alike = (signatures == signatures[now]).mean(axis=1)
        nearer = alike > best
        best[nearer], by[nearer] = alike[nearer], now
        now = int(np.where(free, best, -2.0).argmax())
        if best[now] >= least:
            links.append((int(by[now]), now))
    return links


def _starts(rows: pd.DataFrame, depth: int) -> np.ndarray:
    """Where runs of equal tree and prefix start in sorted entries."""
    paths = np.frombuffer(b"".join(rows["path"]), np.uint8).reshape(len(rows), -1)[:, : 2 * depth]
    trees = rows["tree"].to_numpy()
    new = (paths[1:] != paths[:-1]).any(axis=1) | (trees[1:] != trees[:-1])
    return np.concatenate(([0], np.flatnonzero(new) + 1))


def _runs(batches: Iterator[pd.DataFrame], depth: int) -> Iterator[tuple[pd.DataFrame, bool, bool]]:
    """The same entries, and whether the first and the last run of a frame may go on elsewhere.

    Only runs longer than ``RUN`` are cut between two frames.
    """
    rest, cut = None, True
    for batch in batches:
        if len(batch):
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = int(_starts(rest, depth)[-1])
            if len(rest) - last > RUN:
                yield rest, cut, True
                rest, cut = None, True
            elif last:
                yield rest.iloc[:last], cut, False
                rest, cut = rest.iloc[last:].reset_index(drop=True), False
    if rest is not None:
        yield rest, cut, True


def _walk(depth: int, least: float):
    """The task that reads sorted trie entries and proposes links within runs of a common prefix.

    Runs that are long or go on elsewhere are joined whole, by links with their
    first node.  For those that go on, that node is also returned with the prefix.
    """

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, *cut in _runs(batches, depth):
            nodes, first = rows["node"].to_numpy(), np.append(_starts(rows, depth), len(rows))
            found: set[tuple[int, int, bytes | None]] = set()
            open_runs = {i for i, goes_on in zip((0, len(first) - 2), cut, strict=True) if goes_on}
            for i in open_runs:
                head = rows.iloc[first[i]]
                found.add((head["node"], head["node"], bytes([head["tree"]]) + head["path"][: 2 * depth]))
            for i in np.flatnonzero(np.diff(first) > 1):
                part = nodes[first[i] : first[i + 1]]
                if i in open_runs or len(part) > RUN:
                    found.update((part[0], x, None) for x in part[1:])
                else:
                    signatures = np.frombuffer(b"".join(rows["bytes"].iloc[first[i] : first[i + 1]]), np.uint8).reshape(len(part), -1)
                    found.update((min(part[a], part[b]), max(part[a], part[b]), None) for a, b in _spanning_links(part, signatures, least))
            yield pd.DataFrame(list(found), columns=["a", "b", "run"]).astype({"a": "int64", "b": "int64"})

    return walk


def similar_texts(docs: DataFrame, threshold: float = 0.8, recall: float = 0.99) -> DataFrame:
    """Group documents whose sets of five-word runs have a Jaccard similarity of ``threshold`` or more.

    ``docs`` needs ``doc_id`` and ``text``.  Copies of a text count as one class
    with its smallest ``doc_id``.  Signatures of minimum hashes are sorted along
    several prefix tries; the prefix is so short that a pair at the threshold
    shares one with the wanted recall.  Texts that share a prefix and may be
    similar by their signatures form candidate groups; a very long run of one
    prefix belongs to one group as a whole.  In these, every text is
    compared with every other on the complete sets, block against block, so no
    task grows with a group and only counts and connecting links leave it.

    Returns one row per input row: ``doc_id``, ``n_links`` (other documents that
    are similar to it or have equal text), ``group_id`` (smallest ``doc_id`` that
    links lead to) and ``kept`` (whether that is its own).  Texts of fewer than
    five words count as one run.  Null texts and texts without words join nothing.
    """
    node = F.xxhash64("text").alias("node")
    signed = text_batches(docs).select("doc_id", node, _signature("text").alias("signature"), F.octet_length("text").alias("size"))
    classes = signed.where("signature is not null").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies"), F.first("signature").alias("signature"), F.first("size").alias("size"))
    classes = saved(classes, "signatures")
    width = 2 * DEPTH
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    entries = classes.select("node", "signature", tree)
    path = F.expr(f"substring(signature, tree * {width} + 1, {width})").alias("path")
    entries = entries.select("tree", path, "node", F.expr(f"substring(signature, {TREES * width + 1})").alias("bytes"))
    depth = prefix_depth(threshold, recall)
    error = math.sqrt(threshold * (1 - threshold) / (TREES * DEPTH))
    ordered = entries.repartitionByRange("tree", "path", "node").sortWithinPartitions("tree", "path", "node")
    links = saved(ordered.mapInPandas(_walk(depth, threshold - 3.5 * error), "a long, b long, run binary"), "proposed-links")
    parts = links.where("run is not null")
    heads = parts.groupBy("run").agg(F.min("a").alias("head"))
    links = links.where("run is null").select("a", "b").union(parts.join(heads, "run").select("head", "b"))

    members = classes.select("node", "least", "copies", "size").join(components(links), "node")
    members = saved(members.withColumnRenamed("component", "candidates"), "candidates")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("size") / BLOCK_BYTES)).cast("int").alias("blocks")
    large = members.groupBy("candidates").agg(blocks).where("blocks > 1")
    (large,) = bounded_broadcast([large])
    members = members.join(large, "candidates", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    members = saved(members.withColumnRenamed("node", "n").drop("size"), "proposed-texts")
    (wanted,) = bounded_broadcast([members])
    texts = docs.select("doc_id", "text", node).join(wanted, (F.col("node") == F.col("n")) & (F.col("doc_id") == F.col("least")))
    texts = texts.groupBy("node").agg(*[F.first(x).alias(x) for x in ("text", "copies", "candidates", "blocks")])
    texts = texts.withColumn("block", F.pmod(F.xxhash64("node", F.lit("block")), "blocks").cast("int"))
    texts = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    texts = texts.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")
    found = texts.groupBy("candidates", "low", "high").applyInPandas(_compare(threshold), "node long, near long, to long")
    found = saved(found, "verified-links")

    near = found.groupBy("node").agg(F.sum("near").alias("near"))
    joined = components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    linked = classes.select("node", "least", "copies").join(near, "node", "left").join(joined, "node", "left")
    linked = saved(linked.withColumn("component", F.coalesce("component", "node")), "text-groups")
    first = linked.groupBy("component").agg(F.min("least").alias("group_id"))
    linked = linked.join(first, "component").select(
        "node", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "group_id")
    group = F.coalesce("group_id", "doc_id")
    return docs.select("doc_id", node).join(linked, "node", "left").select(
        "doc_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        group.alias("group_id"), group.eqNullSafe(F.col("doc_id")).alias("kept"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate texts over every row of ``documents``."""
    return similar_texts(read(spark, root, "documents").select("doc_id", "text"))
