"""Read-through cache: reuse a saved copy of an expensive result.

``read_through_cache`` returns the saved copy when a complete one exists and
otherwise builds the frame, saves it as a new version and returns the re-read
copy.  Hit and miss therefore give the same schema and the same rows, and a
write that stopped part-way is ignored and rebuilt.  Each query should get its
own cache path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources import versioned


def read_through_cache(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    refresh: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """The saved copy at ``path`` when complete, else build, save and re-read it."""
    if not refresh:
        hit = versioned.read_latest(spark, path, fmt=fmt)
        if hit is not None:
            return hit
    folder = versioned.write_version(build(), path, fmt=fmt)
    return spark.read.format(fmt).load(folder)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Save ``df`` as the current version under ``path`` and return the copy.

    Re-reading the saved copy cuts the lineage, so later jobs start from the
    stored table and survive the loss of executors that computed it.
    """
    folder = versioned.write_version(df, path)
    return df.sparkSession.read.parquet(folder)


def content_fingerprint(tables: Mapping[str, DataFrame]) -> str:
    """A name for the rows of some tables: equal for equal rows, equally often, in any order and layout.

    Two 64-bit hashes of every row, nulls included, are added up with the number
    of rows, so each task sends one row per table.
    """
    def sums(name: str, df: DataFrame) -> DataFrame:
        cells = [x for c in df.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
        hashes = [F.coalesce(F.sum(F.xxhash64(F.lit(i), *cells).cast("decimal(28,0)")), F.lit(0)).cast("string") for i in (1, 2)]
        return df.agg(F.lit(name).alias("name"), F.lit(df.schema.simpleString()).alias("columns"),
                      F.count(F.lit(1)).cast("string").alias("n"), *hashes)

    rows = reduce(DataFrame.unionByName, [sums(k, v).toDF("name", "columns", "n", "a", "b") for k, v in sorted(tables.items())])
    return hashlib.sha256(repr(sorted(map(tuple, rows.collect()))).encode()).hexdigest()


def cache_by_content(spark: SparkSession, path: str, inputs: Mapping[str, DataFrame], build: Callable[[], DataFrame]) -> DataFrame:
    """The saved copy made from ``inputs`` as they are now, else build, save and re-read it.

    Copies lie under ``path`` by their inputs' fingerprint.  A changed input, even
    under the same table path, therefore never meets an old copy, and a copy whose
    writing did not finish is ignored.
    """
    return read_through_cache(spark, f"{path}/{content_fingerprint(inputs)}", build)
