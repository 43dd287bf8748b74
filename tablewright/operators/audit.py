"""What joins between tables match and lose, from one grouped pass over their keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.sources.cache import save_table


def audit_links(tables: Mapping[str, DataFrame], links: Sequence[tuple[str, str, str]], out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Audit the links (child, key, parent) and return the report and the unmatched keys.

    Keys are whole numbers under the same name in both tables.  The report has a row for
    each link: child rows in all, without a key, matched and unmatched, the number
    of different unmatched keys, and parent rows that no child row names.  The other
    table has the child rows of each unmatched key; it is stored in ``<out_dir>/unmatched``.

    Every table is read once.  Tasks count equal keys before they are shuffled, so a
    key that many rows share costs no more than others.
    """
    sides: dict[str, list] = {}
    for number, (child, key, parent) in enumerate(links):
        for table, is_child in ((child, 1), (parent, 0)):
            sides.setdefault(table, []).append(F.struct(
                F.lit(number).alias("link"), F.col(key).cast("long").alias("value"),
                F.lit(is_child).alias("child"), F.lit(1 - is_child).alias("parent")))
    rows = [tables[name].select(F.inline(F.array(*parts))) for name, parts in sides.items()]
    counts = reduce(DataFrame.unionByName, rows).groupBy("link", "value").agg(
        F.sum("child").alias("n"), F.sum("parent").alias("parents"))
    counts = save_table(counts, f"{out_dir}/keys")

    named = F.col("value").isNotNull()
    matched, lost = named & (F.col("parents") > 0), named & (F.col("parents") == 0)

    def total(column: str, which: Column) -> Column:
        return F.sum(F.when(which, F.col(column)).otherwise(0))

    sums = counts.groupBy("link").agg(
        F.sum("n").alias("n_rows"), total("n", ~named).alias("n_missing"), total("n", matched).alias("n_matched"),
        total("n", lost).alias("n_unmatched"), F.count_if(lost).alias("n_unmatched_keys"),
        total("parents", ~named | (F.col("n") == 0)).alias("n_unused_parents"))
    names = F.broadcast(counts.sparkSession.createDataFrame(
        [(i, *x) for i, x in enumerate(links)], "link int, child string, key string, parent string"))
    report = names.join(sums, "link", "left").drop("link").na.fill(0)
    unmatched = counts.where(lost).join(names, "link").select("child", "key", "parent", "value", "n")
    return report, save_table(unmatched, f"{out_dir}/unmatched")
