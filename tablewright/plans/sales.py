"""Sales-quality jobs: validation with quarantine, county error profile, and
incremental merging of sale batches into the stored wide table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_calendar_date
from tablewright.functions.missing import is_missing, present_value
from tablewright.functions.scalars import code_to_label
from tablewright.operators import relational as rel
from tablewright.operators.explore import Z95
from tablewright.plans.property import (
    FIPS_COUNTIES, WIDE_COLUMNS, _root_tag, enrich_with_lookups, latest_sales,
)
from tablewright.session import shared_root, work_dir
from tablewright.sources import versioned
from tablewright.sources.tables import PropertyTables, read_table

SALE_FIELDS = ["id", "parcelid", "logerror", "transactiondate"]


# A parcel with at least this many sales is looked up on its own, so that its sales needn't meet in one task.
BUSY_PARCEL_ROWS = 100_000
# Sales that one task compares with each other; they bound its memory.
TASK_SALES = 500_000


def known_parcel_flag(rows: DataFrame, parcels: DataFrame, out: str = "known", busy_rows: int = BUSY_PARCEL_ROWS) -> DataFrame:
    """Flag rows whose parcelid is a parcels key.

    Parcels with at least ``busy_rows`` rows are few: they are looked up once
    each and broadcast, and their rows stay spread as they came.  Of the others,
    known and unknown rows come from a semi and an anti join over the same
    shuffles, in which no parcel is large.
    """
    keys = parcels.select("parcelid")
    shared_root(rows.sparkSession)
    flag = F.coalesce(F.col(out), F.lit(False)).alias(out)
    busy = rel.hot_keys(rows, "parcelid", busy_rows).join(keys.distinct().withColumn(out, F.lit(True)), "parcelid", "left")
    busy = F.broadcast(busy.select("parcelid", flag).checkpoint())
    others = rows.join(busy, "parcelid", "left_anti")
    return (rows.join(busy, "parcelid").select(*rows.columns, out)
            .unionByName(rel.fact_join(others, keys, "parcelid", "left_semi").withColumn(out, F.lit(True)))
            .unionByName(rel.fact_join(others, keys, "parcelid", "left_anti").withColumn(out, F.lit(False))))


def validate_sales(sales: DataFrame, parcels: DataFrame, task_sales: int = TASK_SALES) -> DataFrame:
    """One row per distinct sale row with its first failing check and copy count."""
    tasks = max(sales.sparkSession.sparkContext.defaultParallelism, math.ceil(sales.count() / task_sales))
    flagged = known_parcel_flag(sales.select(*SALE_FIELDS), parcels).repartition(tasks, *SALE_FIELDS)
    distinct = flagged.groupBy(*SALE_FIELDS, "known").agg(F.count(F.lit(1)).alias("n_copies"))
    status = (F.when(parse_calendar_date("transactiondate").isNull(), "bad_date")
              .when(~F.col("known"), "unknown_parcel")
              .when(is_missing(distinct, "logerror"), "missing_logerror")
              .otherwise("ok"))
    return distinct.select(*SALE_FIELDS, status.alias("status"), "n_copies")


def sale_validation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Validate every sale; ok rows go to a clean table, the rest to quarantine.

    One write partitioned by status: ``status=ok`` is the clean table and the
    other status folders form the quarantine table, each row keeping its
    status.  Readers of either table prune to their folders.
    """
    checked = validate_sales(read_table(spark, root, "parcel_sales"), read_table(spark, root, "parcels"))
    out = work_dir(spark, f"sale_validation/{_root_tag(root)}", fresh=True)
    stored = versioned.write_version(checked, f"{out}/checked", partition_by=["status"])
    return spark.read.parquet(stored).select(*SALE_FIELDS, "status", "n_copies")


def county_logerror_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean sale error per county with a 95% interval, over distinct sales of
    known parcels with a present error."""
    sales = read_table(spark, root, "parcel_sales")
    distinct = sales.select("id", "parcelid", present_value(sales, "logerror").alias("logerror")) \
        .where(F.col("logerror").isNotNull()).dropDuplicates(["id"])
    parcels = read_table(spark, root, "parcels")
    fips = parcels.select("parcelid", present_value(parcels, "fips").alias("fips"))
    joined = rel.fact_join(distinct, fips, "parcelid", "inner")
    county = F.coalesce(code_to_label(F.col("fips"), FIPS_COUNTIES), F.lit("unknown"))
    g = joined.groupBy(county.alias("county")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("logerror").alias("mean"), F.stddev_samp("logerror").alias("std"))
    half = F.lit(Z95) * F.col("std") / F.sqrt(F.col("n"))
    ok = F.col("n") >= 2
    return g.select("county", "n", "mean", "std", F.when(ok, F.col("mean") - half).alias("ci_low"),
                    F.when(ok, F.col("mean") + half).alias("ci_high"))


# ---------------------------------------------------------------- incremental merge


class LatestRecordStore:
    """The wide property table kept current as sale batches arrive.

    The parcel side of the table (parcels with a coordinate, their lookup
    descriptions and the key-list flag) does not change between batches, so
    it is built once and stored beside the table, in buckets of parcelid.  Each merge reads only the
    sale columns of the stored table, keeps the latest of those and the batch's
    sales per parcel (date first, then sale id, the same order the whole-table
    build uses), and joins the winners to the parcel side once for a complete
    new version.  Merging a batch twice
    therefore changes nothing, batches can arrive in any order, and a merge
    that stops part-way leaves no complete version behind, so it is simply
    run again.
    """

    def __init__(self, spark: SparkSession, root: str, tables: PropertyTables):
        self.spark = spark
        self.root = root
        self.tables = tables

    def current(self) -> DataFrame | None:
        return versioned.read_latest(self.spark, f"{self.root}/table")

    def parcel_side(self) -> DataFrame:
        """The stored parcel side, built when first asked for.

        It is stored in buckets of parcelid, so a merge moves only sale columns
        between tasks.  A session that didn't build it has no such table in its
        catalog and reads the same rows as plain files.
        """
        root = f"{self.root}/parcels"
        found = versioned.latest_complete(self.spark, root)
        folder = found[1] if found else versioned.version_path(root, versioned.next_seq(self.spark, root))
        table = f"parcel_side_{folder.rsplit('-', 1)[1]}"
        if found is None:
            t, n = self.tables, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            parcels = rel.require_present(t.parcels, ["latitude", "longitude"], how="any").repartition(n, "parcelid")
            side = rel.membership_flag(enrich_with_lookups(parcels, t.lookups), t.parcel_list, "parcelid")
            side.write.format("parquet").option("path", folder).bucketBy(n, "parcelid").sortBy("parcelid").saveAsTable(table)
        return self.spark.table(table) if self.spark.catalog.tableExists(table) else self.spark.read.parquet(folder)

    def merge(self, batch: DataFrame) -> str:
        """Merge a batch of sales and return the folder of the new version."""
        sales = batch.select(*SALE_FIELDS)
        stored = self.current()
        if stored is not None:
            sales = sales.unionByName(stored.withColumn("id", F.col("sale_id")).select(*SALE_FIELDS))
        latest = latest_sales(sales).withColumnRenamed("id", "sale_id")
        merged = self.parcel_side().join(latest, "parcelid").select(*WIDE_COLUMNS)
        return versioned.write_version(merged, f"{self.root}/table")


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

_DUCK_DATE = (
    "CASE WHEN regexp_full_match(transactiondate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_strptime(transactiondate, '%Y-%m-%d')::DATE END"
)

SALE_VALIDATION_QUARANTINE_SQL = f"""
SELECT s.id, s.parcelid, s.logerror, s.transactiondate,
  CASE WHEN {_DUCK_DATE} IS NULL THEN 'bad_date'
       WHEN k.parcelid IS NULL THEN 'unknown_parcel'
       WHEN s.logerror IS NULL OR isnan(s.logerror) THEN 'missing_logerror'
       ELSE 'ok' END AS status,
  s.n_copies
FROM (SELECT id, parcelid, logerror, transactiondate, count(*) AS n_copies
      FROM parcel_sales GROUP BY ALL) s
LEFT JOIN (SELECT DISTINCT parcelid FROM parcels) k ON s.parcelid = k.parcelid
"""

COUNTY_LOGERROR_PROFILE_SQL = """
SELECT county, n, mean, std,
  CASE WHEN n >= 2 THEN mean - 1.96 * std / sqrt(n) END AS ci_low,
  CASE WHEN n >= 2 THEN mean + 1.96 * std / sqrt(n) END AS ci_high
FROM (
  SELECT CASE WHEN p.fips IS NULL OR isnan(p.fips) THEN 'unknown' WHEN p.fips = 6037 THEN 'Los Angeles'
              WHEN p.fips = 6059 THEN 'Orange' WHEN p.fips = 6111 THEN 'Ventura'
              ELSE CAST(p.fips AS VARCHAR) END AS county,
         count(*) AS n, avg(s.logerror) AS mean, stddev_samp(s.logerror) AS std
  FROM (SELECT DISTINCT id, parcelid, logerror FROM parcel_sales
        WHERE logerror IS NOT NULL AND NOT isnan(logerror)) s
  JOIN parcels p ON p.parcelid = s.parcelid
  GROUP BY 1)
"""

MONTHLY_SALE_STATS_SQL = f"""
SELECT date_trunc('month', d)::DATE AS month, count(*) AS n_sales,
       avg(CASE WHEN isnan(logerror) THEN NULL ELSE logerror END) AS mean_logerror
FROM (SELECT DISTINCT id, logerror, {_DUCK_DATE} AS d FROM parcel_sales)
WHERE d IS NOT NULL
GROUP BY 1
"""

SALE_STREAM_LATEST_SQL = f"""
WITH u AS (SELECT DISTINCT id, parcelid, logerror, transactiondate FROM parcel_sales)
SELECT parcelid, sale_id, logerror, transactiondate, n_sales FROM (
  SELECT parcelid, id AS sale_id, logerror, transactiondate,
         count(*) OVER (PARTITION BY parcelid) AS n_sales,
         row_number() OVER (PARTITION BY parcelid ORDER BY {_DUCK_DATE} DESC NULLS LAST, id DESC) AS rn
  FROM u) WHERE rn = 1
"""
