"""Bootstrap intervals against resamples drawn one by one."""

import numpy as np
import pytest

from tablewright.operators import bootstrap
from tablewright.plans import exploration


def made_up(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "ab"[i % 2], float(i % 3), float(v)) for i, v in enumerate(rng.lognormal(12, 1.2, 4000))]
    rows += [(9000, "rare", None, 7.1), (9001, "twice", None, 0.1), (9002, "twice", None, 0.3), (9003, None, 1.0, None), (9004, "none", 1.0, float("nan"))]
    return rows, spark.createDataFrame(rows, "id long, kind string, code double, price double")


@pytest.mark.parametrize("part_rows", [100_000, 500])
def test_intervals_enclose_the_right_share_of_resamples(spark, monkeypatch, part_rows):
    monkeypatch.setattr(bootstrap, "PART_ROWS", part_rows)
    rows, df = made_up(spark)
    got = {(r["column"], r["level"]): r for r in bootstrap.mean_intervals(df, ["kind", "code"], "price", "id").collect()}
    again = bootstrap.mean_intervals(df.orderBy("price").repartition(5), ["kind", "code"], "price", "id").collect()
    assert len(again) == len(got) == 7
    for r in again:
        assert np.allclose([r["mean"], r["ci_low"], r["ci_high"]], [got[r["column"], r["level"]][c] for c in ("mean", "ci_low", "ci_high")], rtol=1e-12)
    rng = np.random.default_rng(5)
    for (column, level), r in got.items():
        values = np.array([x[3] for x in rows if str(x[1 if column == "kind" else 2]) == level and x[3] is not None and x[3] == x[3]])
        assert r["n"] == len(values) and np.isclose(r["mean"], values.mean())
        assert values.min() <= r["ci_low"] <= r["ci_high"] <= values.max()
        if len(values) >= 100:
            means = rng.choice(values, (4000, len(values))).mean(axis=1)
            assert 0.01 < (means < r["ci_low"]).mean() < 0.05
            assert 0.95 < (means < r["ci_high"]).mean() < 0.99


def test_property_columns(spark, root):
    rows = exploration.bootstrap_category_means(spark, root).toPandas()
    assert {"fips", "propertycountylandusecode", "propertyzoningdesc"} <= set(rows["column"])
    assert "taxvaluedollarcnt" not in set(rows["column"]) and "parcelid" not in set(rows["column"])
    assert {"6037.0", "6059.0", "6111.0"} <= set(rows.loc[rows["column"] == "fips", "level"])
    assert (rows["ci_low"] <= rows["ci_high"]).all() and not rows.duplicated(["column", "level"]).any()
