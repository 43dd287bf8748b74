"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import components
from tablewright.llm.storage import read, saved

#: Vectors of a bucket compared in one task, against as many others.
BLOCK_ROWS = 1024


def table_plan(rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits per table and number of tables that find a pair at the threshold with the wanted recall.

    Buckets keep about the same size however many rows there are.
    """
    same = 1 - math.acos(threshold) / math.pi
    bits = min(30, max(6, math.ceil(math.log2(max(1, rows) / 48))))
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same**bits))


def _signatures(bits: int, tables: int) -> Callable[[pd.Series], pd.Series]:
    def sign(vectors: pd.Series) -> pd.Series:
        out: list = [None] * len(vectors)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            planes = np.random.default_rng([int(size), bits, tables]).standard_normal((size, bits * tables))
            side = np.stack(vectors.iloc[at].to_numpy()).astype(np.float64) @ planes > 0
            codes = side.reshape(len(at), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
            for i, code in zip(at, codes, strict=True):
                out[i] = code
        return pd.Series(out)

    return sign


def _compare(threshold: float) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """The task that links the vectors of two blocks of a bucket (or of one with itself)."""

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table, low, high = key[-3:]
        vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        vectors /= np.sqrt((vectors * vectors).sum(axis=1))[:, None]
        codes = np.stack(rows["codes"].to_numpy())[:, :table]
        node, copies, block = (rows[c].to_numpy() for c in ("node", "copies", "block"))
        near = vectors @ vectors.T >= threshold
        near &= (block[:, None] != block[None]) if low != high else ~np.eye(len(rows), dtype=bool)
        # One link to the smallest near vector's group joins each vector; all links are counted.
        label = np.arange(len(rows))
        while True:
            least = np.minimum(label, np.where(near, label[None], len(rows)).min(axis=1))
            if (least == label).all():
                break
            label = least
        a, b = np.nonzero(near)
        new = np.ones(len(a), dtype=bool)
        for t in range(table):
            new &= codes[a, t] != codes[b, t]
        links = np.bincount(a[new], weights=copies[b[new]], minlength=len(rows)).astype(np.int64)
        some = near.any(axis=1)
        return pd.DataFrame({"node": node[some], "links": links[some], "to": node[label[some]]})

    return compare


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.995) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``.  Vectors are hashed
    by the side of random hyperplanes they lie on, in several tables.  Vectors
    that share a bucket are compared exactly, in double precision; ``recall`` is
    the chance to meet for a pair right at the threshold, and higher for closer
    ones.  Equal vectors are compared once.  Large buckets are cut into blocks
    and every two blocks meet in a task of their own, so no task grows with a
    bucket.

    Returns one row per input row: ``vec_id``, ``n_links`` (others linked with it
    directly), ``component_id`` (smallest ``vec_id`` that links lead to) and
    ``kept`` (whether that is its own).  Null labels, and vectors that are null,
    zero, empty or hold null or non-finite parts, link with nothing, as do
    vectors of different lengths.
    """
    part = F.col("embedding")
    good = F.col("label").isNotNull() & part.isNotNull() & (F.size(part) > 0) & ~F.exists(
        part, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(part, lambda x: x != 0)
    node = F.when(F.coalesce(good, F.lit(False)), F.xxhash64("label", "embedding")).alias("node")
    named = vectors.select("vec_id", "label", "embedding", node)
    groups = named.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"),
        F.first("label").alias("label"), F.first("embedding").alias("vector"))
    groups = saved(groups, "vectors")
    rows = groups.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = table_plan(rows, threshold, recall)
    signed = saved(groups.withColumn("codes", F.pandas_udf(_signatures(bits, tables), "array<long>")("vector")), "signatures")
    bucket = ["label", "size", "code", "table"]
    entries = signed.select("node", "copies", "vector", "codes", "label", F.size("vector").alias("size"), F.posexplode("codes").alias("table", "code"))
    sizes = entries.groupBy(*bucket).count().where("count > 1")
    sizes = sizes.select(*bucket, F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    entries = entries.join(sizes, bucket)
    block = F.pmod(F.xxhash64("node", F.lit("block")), F.col("blocks")).cast("int")
    entries = entries.withColumn("block", block)
    entries = entries.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    entries = entries.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = entries.select("label", "size", "code", "table", "low", "high", "node", "copies", "vector", "codes", "block")
    found = found.groupBy("label", "size", "code", "table", "low", "high").applyInPandas(_compare(threshold), "node long, links long, to long")
    found = saved(found, "near-vectors")
    joined = components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = groups.select("node", "copies", "least").join(links, "node", "left").join(joined, "node", "left")
    linked = saved(linked.withColumn("component", F.coalesce("component", "node")), "linked-vectors")
    first = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    linked = linked.join(first, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return named.select("vec_id", "node").join(linked, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and components over every row of ``embeddings``."""
    return near_duplicates(read(spark, root, "embeddings"))
