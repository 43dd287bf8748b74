"""A column profile kept current as batches of rows arrive.

Each batch leaves a small summary: a row per column with counts, moments and two
mergeable sketches.  The profile of all rows so far is merged from the summaries,
so no row is read twice.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.missing import numeric_columns, present_value
from tablewright.sources import versioned

#: Sizes of the sketches; distinct counts err by about 1 %, ranks by about 0.3 %.
DISTINCT_BITS = 14
RANK_SIZE = 1000

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def summarise(batch: DataFrame) -> DataFrame:
    """One row per column: what a profile needs to know of these rows."""
    numbers = set(numeric_columns(batch))
    cells = [F.struct(F.lit(c).alias("column"), F.when(present_value(batch, c).isNotNull(), F.xxhash64(present_value(batch, c))).alias("hash"),
                      (present_value(batch, c).cast("double") if c in numbers else F.lit(None).cast("double")).alias("x"))
             for c in batch.columns]
    return batch.select(F.inline(F.array(*cells))).groupBy("column").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("hash").alias("non_missing"), F.hll_sketch_agg("hash", DISTINCT_BITS).alias("distinct"),
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.var_pop("x").alias("variance"), F.min("x").alias("min"), F.max("x").alias("max"),
        F.kll_sketch_agg_double("x", RANK_SIZE).alias("ranks"))


def add_batch(batch: DataFrame, name: str, store: str) -> bool:
    """Store a batch's summary; False if a batch of that name was added before, which changes nothing.

    ``name`` tells batches apart and consists of letters, digits, ``_``, ``-`` and ``.``.  A summary
    counts once its writing is complete, so a stopped job is simply run again.
    """
    if not re.fullmatch(r"\w[\w.-]*", name, re.ASCII):
        raise ValueError(f"{name!r} cannot name a batch")
    path = f"{store}/batch={name}"
    if versioned.latest_complete(batch.sparkSession, path):
        return False
    # A fixed version: of two jobs that add the same batch at once, readers take one.
    versioned.write_version(summarise(batch).coalesce(1), path, seq=1)
    return True


def profile(spark: SparkSession, store: str, names: list[str]) -> DataFrame:
    """The profile of all rows in the named batches, merged from their summaries."""
    found = [versioned.latest_complete(spark, f"{store}/batch={name}") for name in names]
    if missing := [n for n, x in zip(names, found) if x is None]:
        raise ValueError(f"batches without a summary: {missing}")
    parts = spark.read.parquet(*[path for _, path in found])
    merged = parts.groupBy("column").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("non_missing").alias("non_missing"), F.hll_union_agg("distinct").alias("distinct"),
        F.sum("n").alias("n"), F.try_divide(F.sum(F.col("mean") * F.col("n")), F.sum("n")).alias("mean"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.kll_merge_agg_double("ranks").alias("ranks"))
    # Squares around the common mean, from each batch's own and its mean's distance.
    means = F.broadcast(merged.select("column", F.col("mean").alias("common")))  # a row per column
    squares = parts.join(means, "column").groupBy("column").agg(
        F.sum(F.col("n") * (F.col("variance") + (F.col("mean") - F.col("common")) ** 2)).alias("squares"))
    quartiles = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("ranks", F.lit(p))).alias(q) for q, p in QUARTILES.items()]
    distinct = F.when(F.col("non_missing") > 0, F.hll_sketch_estimate("distinct")).otherwise(0).cast("double")
    return merged.join(squares, "column").select(
        "column", "n_rows", "non_missing", distinct.alias("n_distinct_est"), "mean",
        F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1))).alias("std"), "min", "max", *quartiles)
