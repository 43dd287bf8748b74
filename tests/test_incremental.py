"""Incremental merges and streaming jobs against their whole-table results."""

import os
import tempfile

from pyspark.sql import functions as F

from tablewright.plans import property as prop
from tablewright.plans.sales import LatestRecordStore
from tablewright.sources.tables import PropertyTables, read_table
from tablewright.streaming import sales as streams
from tests.conftest import data_dir


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_is_order_free_and_idempotent(spark):
    root = data_dir("sf0.001")
    tables = PropertyTables.load(spark, root)
    whole = prop.build_latest_enriched_records(tables)
    b = F.pmod(F.xxhash64("id"), F.lit(3))
    batches = [tables.sales.where(b == i) for i in range(3)]
    store = LatestRecordStore(spark, tempfile.mkdtemp(prefix="store-") + "/t", tables)
    for batch in [batches[1], batches[2], batches[0], batches[2]]:
        store.merge(batch)
    assert _same(store.current(), whole)


def _write_feed(spark, folder, part, i):
    part.coalesce(1).write.parquet(os.path.join(folder, f"delivery={i:04d}"))


def test_monthly_stream_resumes_without_double_counting(spark):
    root = data_dir("sf0.001")
    sales = read_table(spark, root, "parcel_sales")
    b = F.pmod(F.xxhash64("id"), F.lit(3))
    work = tempfile.mkdtemp(prefix="stream-")
    feed, ckpt, table = f"{work}/feed", f"{work}/ckpt", f"{work}/table"
    _write_feed(spark, feed, sales.where(b == 0), 0)
    streams.monthly_sale_stats(spark, f"{feed}/*", ckpt, table)
    _write_feed(spark, feed, sales.where(b >= 1), 1)
    # A repeated delivery of rows already counted.
    _write_feed(spark, feed, sales.where(b == 0), 2)
    got = streams.monthly_sale_stats(spark, f"{feed}/*", ckpt, table)
    from tablewright.functions.dates import parse_calendar_date
    want = (sales.dropDuplicates(["id"]).withColumn("month", F.trunc(parse_calendar_date("transactiondate"), "month"))
            .where(F.col("month").isNotNull()).groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_sales"), F.avg("logerror").alias("mean_logerror")))
    g = {r.month: (r.n_sales, r.mean_logerror) for r in got.collect()}
    w = {r.month: (r.n_sales, r.mean_logerror) for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert g[k][0] == w[k][0]
        assert (g[k][1] is None and w[k][1] is None) or abs(g[k][1] - w[k][1]) < 1e-12


def test_latest_per_parcel_stream_matches_batch(spark):
    root = data_dir("sf0.001")
    sales = read_table(spark, root, "parcel_sales")
    b = F.pmod(F.xxhash64("parcelid", "id"), F.lit(2))
    work = tempfile.mkdtemp(prefix="stream2-")
    feed = f"{work}/feed"
    _write_feed(spark, feed, sales.where(b == 0), 0)
    _write_feed(spark, feed, sales.where(b == 1), 1)
    got = streams.latest_sale_per_parcel_stream(spark, f"{feed}/*", f"{work}/ckpt", f"{work}/table", files_per_batch=1)
    latest = prop.latest_sales(sales)
    n = sales.dropDuplicates(["id"]).groupBy("parcelid").agg(F.count(F.lit(1)).alias("n_sales"))
    want = latest.join(n, "parcelid").select("parcelid", F.col("id").alias("sale_id"), "logerror",
                                             "transactiondate", "n_sales")
    assert _same(got, want)


def test_merges_leave_the_parcel_side_where_it_lies(spark):
    tables = PropertyTables.load(spark, data_dir("sf0.001"))
    store = LatestRecordStore(spark, tempfile.mkdtemp(prefix="store-") + "/t", tables)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store.merge(tables.sales)
        merged = store.parcel_side().join(prop.latest_sales(tables.sales), "parcelid")
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange ") == 1 and "Bucketed: true" in plan
    # A session whose catalog lacks the table reads the same parcels.
    parcels = sorted(r.parcelid for r in store.parcel_side().select("parcelid").collect())
    for table in [t.name for t in spark.catalog.listTables() if t.name.startswith("parcel_side_")]:
        spark.sql(f"DROP TABLE {table}")
    assert sorted(r.parcelid for r in store.parcel_side().select("parcelid").collect()) == parcels
