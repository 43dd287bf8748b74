"""Profiles merged from batches against one pass over all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.operators import batch_profile
from tablewright.session import work_dir


def check(spark, df, batches):
    store = work_dir(spark, "tests/batches", fresh=True)
    for name, batch in batches.items():
        assert batch_profile.add_batch(batch, name, store)
    assert not batch_profile.add_batch(df, next(iter(batches)), store)
    got = {r["column"]: r for r in batch_profile.profile(spark, store, list(batches)).collect()}
    rows = df.toPandas()
    assert set(got) == set(df.columns)
    for c, kind in df.dtypes:
        r, present = got[c], rows[c].dropna()
        assert (r["n_rows"], r["non_missing"]) == (len(rows), len(present))
        assert abs(r["n_distinct_est"] - present.nunique()) <= 0.05 * present.nunique()
        numbers = ["mean", "std", "min", "max", "q25", "q50", "q75"]
        if kind == "string" or not len(present):
            assert [r[x] for x in numbers] == [None] * 7
            continue
        x = present.to_numpy(float)
        assert np.allclose([r["mean"], r["min"], r["max"]], [x.mean(), x.min(), x.max()])
        assert r["std"] is None if len(x) == 1 else np.isclose(r["std"], x.std(ddof=1), atol=1e-9)
        for q, p in batch_profile.QUARTILES.items():
            assert (x < r[q]).mean() <= p + 0.01 and (x <= r[q]).mean() >= p - 0.01


def test_sales_in_batches(spark, root):
    sales = spark.read.parquet(f"{root}/parcel_sales.parquet")
    part = F.pmod(F.xxhash64("id"), F.lit(3))
    check(spark, sales, {f"day-{i}": sales.where(part == i) for i in range(3)})


def test_missing_values_and_a_batch_without_rows(spark):
    rows = [(1, 0.0, "a", None), (2, -0.0, "A", None), (3, float("nan"), None, None), (3, None, "a ", None), (3, 1e100, "", None)]
    df = spark.createDataFrame(rows, "k long, x double, t string, none double")
    check(spark, df, {"a": df.where("k < 3"), "b": df.where("k >= 3"), "empty": df.limit(0)})


def test_names_and_missing_batches(spark):
    store = work_dir(spark, "tests/batches", fresh=True)
    with pytest.raises(ValueError, match="cannot name"):
        batch_profile.add_batch(spark.range(1), "../x", store)
    with pytest.raises(ValueError, match="without a summary"):
        batch_profile.profile(spark, store, ["unknown"])
