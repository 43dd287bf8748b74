"""Versioned table folders with commit markers.

A table root holds one sub-folder per version, ``v<seq>-<tag>``.  Spark writes
the ``_SUCCESS`` marker only when a write job commits, so a folder without it
is a write that stopped part-way and is ignored.  Readers take the complete
version with the highest sequence number.  Nothing is ever deleted: a new
write goes to a new folder and becomes visible atomically when its marker
appears, which is what makes caches, sinks and upserts safe to restart.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{20})-([0-9a-z]+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a version folder holds the commit marker."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def list_versions(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    """All version folders under ``root`` as (seq, path, complete)."""
    fs, hpath, _ = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        if not status.isDirectory():
            continue
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m:
            folder = f"{root.rstrip('/')}/{name}"
            out.append((int(m.group(1)), folder, is_complete(spark, folder)))
    out.sort()
    return out


def latest_complete(
    spark: SparkSession, root: str, below: int | None = None
) -> tuple[int, str] | None:
    """The newest complete version, optionally only those with seq < below."""
    best = None
    for seq, folder, complete in list_versions(spark, root):
        if complete and (below is None or seq < below):
            best = (seq, folder)
    return best


def next_seq(spark: SparkSession, root: str) -> int:
    """The sequence number for the next version under ``root``."""
    versions = list_versions(spark, root)
    return (versions[-1][0] + 1) if versions else 1


def version_path(root: str, seq: int) -> str:
    """A fresh, unique folder name for version ``seq``."""
    return f"{root.rstrip('/')}/v{seq:020d}-{uuid.uuid4().hex[:12]}"


def write_version(
    df: DataFrame,
    root: str,
    seq: int | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new version folder and return its path.

    The folder name is unique, so the write never replaces or deletes an
    existing folder; it becomes the current version once Spark commits it.
    """
    spark = df.sparkSession
    if seq is None:
        seq = next_seq(spark, root)
    folder = version_path(root, seq)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(folder)
    return folder


def read_latest(
    spark: SparkSession,
    root: str,
    schema=None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame | None:
    """The newest complete version under ``root``, or None."""
    found = latest_complete(spark, root)
    if found is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(found[1])
