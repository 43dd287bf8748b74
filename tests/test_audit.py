"""Join audits, ties with the baseline and bins of a constant column."""

import pytest
from pyspark.sql import functions as F

from tablewright.operators import binning, evaluate
from tablewright.operators.audit import audit_links
from tablewright.plans import property as prop
from tablewright.session import work_dir
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_property_links(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_matches_sql(prop.join_integrity_report(spark, root), prop.JOIN_INTEGRITY_REPORT_SQL, root)


def test_unmatched_keys_add_up(spark):
    child = spark.createDataFrame([(1,), (1,), (7,), (7,), (8,), (None,)], "k long")
    parent = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k long")
    tables = {"child": child, "parent": parent, "empty": child.limit(0)}
    report, lost = audit_links(tables, [("child", "k", "parent"), ("empty", "k", "parent")], work_dir(spark, "tests/audit", fresh=True))
    assert sorted(map(tuple, report.collect())) == [
        ("child", "k", "parent", 6, 1, 2, 3, 2, 3), ("empty", "k", "parent", 0, 0, 0, 0, 0, 4)]
    assert sorted(map(tuple, lost.collect())) == [("child", "k", "parent", 7, 2), ("child", "k", "parent", 8, 1)]


@pytest.mark.parametrize("seed", range(6))
def test_predicting_the_mean_is_no_better_than_the_baseline(spark, seed):
    df = spark.range(997).select((F.rand(seed) * 1e6).alias("y"), F.lit("a").alias("split"))
    mean = df.agg(F.avg("y")).first()[0]
    tied = df.withColumn("yhat", F.lit(mean))
    assert not any(r.model_better for r in evaluate.better_than_baseline(tied).collect())
    assert not any(r.better for r in evaluate.split_scores(tied, "split", "y", "yhat").collect())
    close = df.withColumn("yhat", F.col("y") * 0.5 + mean * 0.5)
    assert all(r.model_better for r in evaluate.better_than_baseline(close).collect())


@pytest.mark.parametrize("value, first", [(30.0, 29.97), (0.0, -0.001)])
def test_bins_of_a_constant_column_keep_their_edge(spark, value, first):
    df = spark.createDataFrame([(value,)] * 3, "x double")
    rows = binning.histograms(df, ["x"], 10, "right", lower_shift=True).orderBy("bin").collect()
    assert rows[0].lower == pytest.approx(first, abs=1e-12)
    assert [r["count"] for r in rows] == [0, 0, 0, 0, 3, 0, 0, 0, 0, 0]
