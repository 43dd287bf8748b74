"""Jobs without cross-check SQL, checked against direct pandas computations."""

import numpy as np
import pandas as pd
import pytest

from tablewright.plans import cleaning, customers, exploration
from tablewright.sources.tables import PARCEL_NAMES


@pytest.fixture(scope="module")
def parcels_pdf(root):
    return pd.read_parquet(f"{root}/parcels.parquet")


def _fences(s):
    s = s.dropna()
    q1, q3 = np.quantile(s, [0.25, 0.75])
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def test_remove_outliers_continuous(spark, root, parcels_pdf):
    pdf = parcels_pdf
    n = len(pdf)
    tested = [c for c in PARCEL_NAMES
              if pdf[c].dtype.kind in "if" and "id" not in c
              and c not in ("roomcnt", "latitude", "longitude", "censustractandblock")
              and pdf[c].notna().sum() >= 0.5 * n and pdf[c].nunique() >= 10]
    keep = pd.Series(True, index=pdf.index)
    for c in tested:
        lo, hi = _fences(pdf[c])
        keep &= (pdf[c] > lo) & (pdf[c] < hi)
    want = set(pdf.loc[keep, "parcelid"])
    got = {r.parcelid for r in cleaning.remove_outliers_continuous(spark, root).select("parcelid").collect()}
    assert got == want and len(tested) >= 5


def test_drop_sparse_columns_and_rows(spark, root, parcels_pdf):
    pdf = parcels_pdf
    need = round(0.5 * len(pdf))
    kept_cols = [c for c in pdf.columns if pdf[c].notna().sum() >= need]
    assert cleaning.drop_sparse_columns(spark, root).columns == kept_cols
    sub = pdf[kept_cols]
    want = set(pdf.loc[sub.notna().sum(axis=1) >= round(0.75 * len(kept_cols)), "parcelid"])
    got = {r.parcelid for r in cleaning.handle_missing_values(spark, root).select("parcelid").collect()}
    assert got == want


def test_univariate_profile(spark, root, parcels_pdf):
    pdf = parcels_pdf
    out = exploration.univariate_profile(spark, root).collect()
    by_col = {}
    for r in out:
        by_col.setdefault(r.column, []).append(r)
    for c in exploration.PROFILE_COLUMNS:
        s = pdf[c].dropna()
        rows = by_col[c]
        if pdf[c].dtype == object or s.nunique() < 10:
            assert all(r.role == "categorical" for r in rows)
            assert sum(r["count"] for r in rows) == len(s) and len(rows) == s.nunique()
        else:
            assert [r["count"] for r in sorted(rows, key=lambda r: int(r.item))] == list(
                np.histogram(s, bins=10)[0])


def test_scale_compare_counts_match_across_stages(spark, root):
    from tests.split_inputs import scale_compare_rows
    rows = scale_compare_rows(spark, root)
    before = {(r.column, r.bin): r["count"] for r in rows if r.stage == "before"}
    after = {(r.column, r.bin): r["count"] for r in rows if r.stage == "after"}
    assert before == after and len(before) == 30


def test_customer_prep_sets(spark, root):
    out = customers.customer_prep(spark, root)
    rows = out.collect()
    n = len(rows)
    from tablewright.operators.split import stage_sizes
    counts = {s: sum(1 for r in rows if r.split == s) for s in ("train", "validate", "test")}
    assert tuple(counts.values()) == stage_sizes(n)
    train = [r for r in rows if r.split == "train"]
    for c in ("age", "annual_income", "spending_score"):
        vals = [getattr(r, c) for r in train]
        assert min(vals) == 0.0 and max(vals) == 1.0


def test_bivariate_profile_matches_per_feature_tables(spark, root):
    from tablewright.operators import explore
    from tablewright.sources.tables import read_table

    p = read_table(spark, root, "parcels")
    out = explore.bivariate_profile(p, exploration.PROFILE_COLUMNS, exploration.TARGET)
    cat = out.where("role = 'categorical' AND feature = 'fips'").select(
        "level", "count", "mean").collect()
    want = explore.target_mean_by_category(p, "fips", exploration.TARGET).collect()
    assert len(cat) == 3 and sorted((float(r.level), r["count"], round(r.mean, 6)) for r in cat) == sorted(
        (r.fips, r.n, round(r.mean, 6)) for r in want)
    num = out.where("role = 'numeric' AND feature = 'calculatedfinishedsquarefeet'").select(
        "x_bin", "y_bin", "count").collect()
    want = explore.scatter_bins(p, "calculatedfinishedsquarefeet", exploration.TARGET).select(
        "x_bin", "y_bin", "count").collect()
    assert sorted(map(tuple, num)) == sorted(map(tuple, want))


def test_scaled_split_report(spark, root):
    rows = customers.scaled_split_report(spark, root).collect()
    train = [r for r in rows if r.split == "train"]
    assert len(train) == 3 and all(r.min == 0.0 and r.max == 1.0 for r in train)
    assert {r.split for r in rows} == {"train", "validate", "test"}


def test_wide_table_cleaning_report_first_step(spark, root):
    from tablewright.operators.profile import nulls_by_col
    from tablewright.plans import pipelines, property as prop

    rep = pipelines.wide_table_cleaning_report(spark, root)
    first = {r.column: r.num_rows_missing for r in rep.where("step_no = 0").collect()}
    want = {r.column: r.num_rows_missing for r in nulls_by_col(prop.latest_enriched_records(spark, root)).collect()}
    assert first == want
    assert rep.select("step_no").distinct().count() == 6


def test_approximate_jobs_within_tolerance(spark, root):
    from tablewright.plans import profiling

    tables = {t: pd.read_parquet(f"{root}/{t}.parquet") for t in ("parcels", "parcel_sales")}
    for r in profiling.approx_distinct_counts(spark, root).collect():
        s = tables[r.table][r.column]
        exact = (s.dropna() + 0.0).nunique() if s.dtype.kind == "f" else s.dropna().nunique()
        assert (exact == 0 and r.n_distinct_est == 0) or abs(r.n_distinct_est - exact) <= 0.05 * exact
    for r in profiling.approx_quartiles(spark, root).collect():
        s = tables[r.table][r.column].dropna().astype(float).to_numpy()
        if len(s) == 0:
            assert r.q25 is None
            continue
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert (s < v).mean() <= p + 0.01 and (s <= v).mean() >= p - 0.01


def test_bin_counts_sum_to_present_count(spark, root, parcels_pdf):
    from tablewright.plans import profiling

    hist = exploration.histogram(spark, root).collect()
    for c in exploration.MAIN_COLUMNS:
        assert sum(r["count"] for r in hist if r.column == c) == parcels_pdf[c].notna().sum()
    shoppers = pd.read_parquet(f"{root}/shoppers.parquet")
    binned = profiling.binned_counts(spark, root).collect()
    for c in ("age", "annual_income", "spending_score"):
        rows = [r for r in binned if r.column == c]
        assert len(rows) == 10 and sum(r["count"] for r in rows) == shoppers[c].notna().sum()


def test_holdout_rows_never_change_the_train_fit(spark, root):
    from pyspark.sql import functions as F

    from tablewright.operators import scale
    from tablewright.sources.tables import read_table

    df = read_table(spark, root, "shoppers").withColumn(
        "split", F.when(F.pmod("customer_id", F.lit(10)) < 6, "train").otherwise("test"))
    # Holdout values replaced by extreme made-up numbers.
    altered = df.withColumn("age", F.when(F.col("split") == "test", F.lit(10_000)).otherwise(F.col("age")))
    for cls in (scale.MinMaxScaler, scale.StandardScaler, scale.RobustScaler):
        _, a = scale.fit_on_train(df, ["age"], cls)
        _, b = scale.fit_on_train(altered, ["age"], cls)
        assert a == b
