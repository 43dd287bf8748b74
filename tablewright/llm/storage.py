"""Reading tables and storing intermediate results in the shared folder."""

from __future__ import annotations

import ctypes

import pyarrow
from pyspark.sql import DataFrame, SparkSession

from tablewright.session import work_dir


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder and return it as a table.

    Cuts the lineage: when an executor is lost, later steps read the files
    again instead of repeating the work that made them.
    """
    path = work_dir(df.sparkSession, f"llm/{name}", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_batches(docs: DataFrame, rows: int = 1000) -> DataFrame:
    """The same table, with fewer rows sent to Python at once.

    Arrow's default of 10,000 rows a batch ignores how long texts are.  A limit
    that the session sets itself is kept.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if conf.get(name) == "10000":
        conf.set(name, str(rows))
    return docs


def release_memory() -> None:
    """Give back what a worker's earlier tasks have freed but its allocators still hold.

    Spark keeps workers from stage to stage, so that memory would add up.
    """
    pyarrow.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)
