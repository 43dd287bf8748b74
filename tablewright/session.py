"""Session helpers: shared work folders and a local session for scripts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """Return the cluster-wide shared folder named by ``spark.checkpoint.dir``.

    Jobs that persist tables, caches or streaming state keep them under this
    folder so that every executor (and a restarted driver) can see them.  On a
    cluster the setting is required.  In local mode, when it is unset, a fresh
    folder is created and registered so the session has one.
    """
    value = _configured_checkpoint_dir(spark)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on this cluster"
        )
    folder = tempfile.mkdtemp(prefix="tablewright-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for one job under the shared root.

    With ``fresh`` the folder gets a unique suffix, so each run writes to its
    own place and never touches an earlier run's files.
    """
    base = f"{shared_root(spark)}/tablewright/{name}"
    if fresh:
        base = f"{base}/run-{uuid.uuid4().hex[:12]}"
    return base


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tablewright")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
