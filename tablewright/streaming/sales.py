"""Structured Streaming over the sales feed.

Both jobs read an append-only folder of sale files.  Exact repeated
deliveries are removed with streaming de-duplication on the sale id (the
state store keeps every id seen, so a repeat is caught however late it
arrives) and no watermark is set, because late sales must still update their
month or parcel.  Progress and state live in the checkpoint folder, so a
stopped job resumes where it stopped without losing or double counting rows.

Results are written from ``foreachBatch`` as versioned folders keyed by the
batch id: a replayed batch rewrites the same version from the same inputs,
which makes the sink idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_calendar_date
from tablewright.functions.missing import present_value
from tablewright.sources import versioned
from tablewright.sources.tables import SALE_COLUMNS, struct


def _source(spark: SparkSession, source_dir: str, files_per_batch: int | None) -> DataFrame:
    """The feed; a micro-batch takes all new files unless ``files_per_batch`` limits it."""
    feed = spark.readStream.schema(struct(SALE_COLUMNS))
    if files_per_batch is not None:
        feed = feed.option("maxFilesPerTrigger", files_per_batch)
    return feed.parquet(source_dir)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def monthly_sale_stats(spark: SparkSession, source_dir: str, checkpoint: str, table_root: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Per-month distinct sale counts and mean error, kept current as files arrive."""
    sales = _source(spark, source_dir, files_per_batch)
    dated = sales.withColumn("month", F.trunc(parse_calendar_date("transactiondate"), "month")) \
        .where(F.col("month").isNotNull())
    unique = dated.dropDuplicates(["id"])
    monthly = unique.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.avg(F.when(~F.isnan("logerror"), F.col("logerror"))).alias("mean_logerror"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        versioned.write_version(batch.select("month", "n_sales", "mean_logerror"), table_root, seq=batch_id + 1)

    _run(monthly.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return versioned.read_latest(spark, table_root)


def latest_sale_per_parcel_stream(spark: SparkSession, source_dir: str, checkpoint: str, table_root: str,
                                  files_per_batch: int | None = None) -> DataFrame:
    """One current row per parcel with its latest sale and distinct sale count.

    Each micro-batch emits the parcels it changed (update mode); they are
    upserted into the stored table, which is rewritten as a new version.
    """
    sales = _source(spark, source_dir, files_per_batch)
    unique = sales.dropDuplicates(["id"])
    best = F.struct(parse_calendar_date("transactiondate").alias("d"), F.col("id").alias("sale_id"),
                    F.col("logerror"), F.col("transactiondate"))
    current = unique.groupBy("parcelid").agg(F.max(best).alias("b"), F.count(F.lit(1)).alias("n_sales")) \
        .select("parcelid", F.col("b.sale_id").alias("sale_id"), F.col("b.logerror").alias("logerror"),
                F.col("b.transactiondate").alias("transactiondate"), "n_sales")

    def upsert(changed: DataFrame, batch_id: int) -> None:
        seq = batch_id + 1
        # Read twice below, so stored first: a second read would run the aggregation again.
        changed = spark.read.parquet(versioned.write_version(changed, f"{table_root}/changes", seq=seq))
        base = versioned.latest_complete(spark, table_root, below=seq)
        if base is None:
            merged = changed
        else:
            stored = spark.read.parquet(base[1])
            merged = stored.join(changed.select("parcelid"), "parcelid", "left_anti").unionByName(changed)
        versioned.write_version(merged, table_root, seq=seq)

    _run(current.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    return versioned.read_latest(spark, table_root)
