"""Splitting documents into shards of nearly equal bytes by histogram sort."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.storage import read, saved

#: Rows of a shard numbered in one task.
RUN_ROWS = 8192
#: Bits of the sort key that one counting pass resolves.
STEP = 8


def _digit(place: int) -> F.Column:
    """The ``place``-th group of bits of the 128-bit key (text hash, then document hash)."""
    half, shift = ("key", "tie")[place * STEP // 64], 64 - STEP - place * STEP % 64
    return F.shiftrightunsigned(half, shift).bitwiseAND(F.lit((1 << STEP) - 1)).cast("int")


def _signed(prefix: tuple[int, ...]) -> tuple[int, int]:
    """The lowest 128-bit key with these first digits, as two longs that sort like it."""
    full = [*prefix, *[0] * (128 // STEP - len(prefix))]
    value = int.from_bytes(bytes(full), "big")
    return (value >> 64) - (1 << 63), (value & ((1 << 64) - 1)) - (1 << 63)


def find_splitters(facts: DataFrame, shards: int, tolerance: float, group_tolerance: float) -> list[tuple[int, int]]:
    """Keys at which the rows of ``facts`` (``key``, ``tie``, ``size``) split into equal bytes.

    Every pass counts the exact bytes between candidate boundaries, over all
    partitions at once, and keeps those candidates next to a wanted share.  A
    boundary is settled when it misses its share by at most ``tolerance`` of a
    shard; within one text's copies, up to ``group_tolerance`` is accepted so
    that the copies stay together.  The counts that reach the driver number at
    most ``2**STEP`` per open boundary.
    """
    total = facts.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    share = total / shards
    found: dict[int, tuple[int, ...]] = {}
    wanted = {(): (0, list(range(1, shards)))}
    place = 0
    while wanted and total:
        prefix = F.array(*[_digit(i) for i in range(place)]) if place else F.array().cast("array<int>")
        open_cells = [F.array(*map(F.lit, p)) for p in wanted] if place else []
        rows = facts.where(prefix.isin(*open_cells)) if place else facts
        counted = rows.groupBy(prefix.alias("prefix"), _digit(place).alias("digit")).agg(F.sum("size").alias("size")).collect()
        cells: dict[tuple[int, ...], dict[int, int]] = {}
        for r in counted:
            cells.setdefault(tuple(r["prefix"]), {})[r["digit"]] = r["size"]
        place += 1
        allowed = share * (group_tolerance if place * STEP >= 64 else tolerance)
        refined: dict[tuple[int, ...], tuple[int, list[int]]] = {}
        for cell, (before, numbers) in wanted.items():
            digits = sorted(cells[cell])
            edges = [before, *(before + x for x in accumulate(cells[cell][d] for d in digits))]
            for number in numbers:
                i = min(max(bisect_right(edges, number * share) - 1, 0), len(digits) - 1)
                low, high = number * share - edges[i], edges[i + 1] - number * share
                if min(low, high) <= allowed or place * STEP >= 128:
                    upper = high < low
                    after = int.from_bytes(bytes([*cell, digits[i]]), "big") + upper
                    ends = after >> (8 * place)
                    found[number] = () if ends else tuple(after.to_bytes(place, "big"))
                else:
                    refined.setdefault((*cell, digits[i]), (edges[i], []))[1].append(number)
        wanted = refined
    last = ((1 << 63) - 1, (1 << 63) - 1)
    return [_signed(found[n]) if found.get(n) else last for n in range(1, shards)]


def shard_documents(docs: DataFrame, shards: int, tolerance: float = 0.005, group_tolerance: float = 0.03) -> DataFrame:
    """Deal documents into ``shards`` of nearly equal bytes, copies of a text side by side.

    ``docs`` needs ``doc_id`` and ``text``.  A document counts its UTF-8 bytes
    plus one; null text counts as empty.  Shards are ranges of a hash of the
    text, with a hash of the document to split texts that have very many copies.
    Adds ``size``, ``shard`` (from 0) and ``slot``, the row's place in its shard,
    without gaps; columns of those names are replaced.  An empty table gives no
    rows.  Rows move once, straight to the task that numbers them.
    """
    docs = docs.drop("size", "shard", "slot")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    tie = F.xxhash64(F.col("doc_id").cast("string"), F.lit("document"))
    facts = saved(docs.select(key.alias("key"), tie.alias("tie"), size.alias("size")), "shard-keys")
    splitters = find_splitters(facts, shards, tolerance, group_tolerance)

    def shard(key: F.Column, tie: F.Column) -> F.Column:
        low = F.lit(-(1 << 63))
        place = F.struct(key.bitwiseXOR(low).alias("key"), tie.bitwiseXOR(low).alias("tie"))
        bounds = F.array(*[F.struct(F.lit(a).cast("long").alias("key"), F.lit(b).cast("long").alias("tie")) for a, b in splitters])
        return F.size(F.filter(bounds, lambda x: x <= place)) if splitters else F.lit(0)

    runs = max(1, -(-facts.count() // (RUN_ROWS * shards)))
    run = F.pmod("tie", F.lit(runs)).alias("run")
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        facts.select(shard(F.col("key"), F.col("tie")).alias("shard"), run).groupBy("shard", "run").agg(F.count(F.lit(1)).alias("rows"))
        .select("shard", "run", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    )
    rows = docs.select(F.struct(*docs.columns).alias("doc"), size.alias("size"), key.alias("key"), tie.alias("tie"))
    rows = rows.select("doc", "size", "tie", "key", shard(F.col("key"), F.col("tie")).alias("shard"), run)
    order = Window.partitionBy("shard", "run").orderBy("key", "tie")
    rows = rows.withColumn("place", F.row_number().over(order) - 1).join(starts, ["shard", "run"])
    return rows.select("doc.*", "size", "shard", (F.col("start") + F.col("place")).alias("slot"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every row of ``documents``, over 16 shards of nearly equal bytes."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    facts = docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shard_documents(facts, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
