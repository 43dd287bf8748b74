"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.storage import saved


def _order(node: str, turn: int) -> F.Column:
    return F.struct(F.xxhash64(F.col(node), F.lit(turn)).alias("h"), F.col(node).alias("node"))


def components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (``a``, ``b``: long) its component.

    Each turn points every node at the smallest of itself and its neighbours in
    a random order drawn for the turn, then replaces both ends of each link by
    what they point at.  Links within a group vanish, so the table shrinks by a
    constant factor a turn, long chains included.  A node with very many links
    costs no more than others: only minima are gathered per node.

    Returns ``node`` and ``component`` (one of the component's nodes), one row
    per node.  Links of a node with itself and links with a null end count for
    nothing; without links the result is empty.
    """
    ends = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    first = left = saved(links.where(F.col("a") != F.col("b")).select(*ends).distinct(), "links")
    turns: list[DataFrame] = []
    while not left.isEmpty():
        turn = len(turns)
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        points = (
            both.groupBy("a").agg(F.min(_order("b", turn)).alias("low"))
            .where(F.col("low") < _order("a", turn))
            .select(F.col("a").alias("node"), F.col("low.node").alias("to"))
        )
        turns.append(saved(points, "pointers"))
        for end in ("a", "b"):
            to = turns[-1].select(F.col("node").alias(end), "to")
            left = left.join(to, end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
        left = saved(left.where(F.col("a") != F.col("b")).select(*ends).distinct(), "links")
    nodes = first.select(F.col("a").alias("node")).union(first.select("b")).distinct()
    nodes = nodes.withColumn("component", F.col("node"))
    for points in turns:
        to = points.select(F.col("node").alias("component"), "to")
        nodes = nodes.join(to, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return nodes
