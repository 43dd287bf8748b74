"""Operators on small hand-built frames, including awkward rows."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.operators import binning, clean, evaluate, explore, ranks, relational, scale, selection, split
from tablewright.operators.rank_correlation import rank_correlations


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert ranks.exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"] == [1.75, 2.5, 4.75]


def test_quartiles_skip_nan_and_empty_column(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), None), (3.0, None)], "x double, y double")
    q = ranks.exact_quantiles(df, ["x", "y"], [0.5])
    assert q["x"] == [2.0] and q["y"] == [None]


def test_ranged_prefix_sums_equal_window(spark):
    rng = np.random.default_rng(7)
    # A hot value holding a third of the rows, plus a spread of others.
    vals = np.concatenate([np.full(3000, 5.0), rng.integers(0, 4000, 6000).astype(float)])
    pdf = pd.DataFrame({"g": rng.integers(0, 3, len(vals)), "value": vals})
    df = spark.createDataFrame(pdf).groupBy("g", "value").agg(F.count(F.lit(1)).alias("w"))
    small = ranks.prefix_sums(df, ["g"], [("value", True)], "w", "b").orderBy("g", "value").collect()
    big = ranks.prefix_sums(df, ["g"], [("value", True)], "w", "b", target_rows=300).orderBy("g", "value").collect()
    assert small == big
    q1 = ranks.exact_quantiles(spark.createDataFrame(pdf[["value"]]), ["value"], [0.1, 0.5, 0.9])
    q2 = ranks.exact_quantiles(spark.createDataFrame(pdf[["value"]]), ["value"], [0.1, 0.5, 0.9], target_rows=500)
    assert q1 == q2 == {"value": list(np.quantile(pdf.value, [0.1, 0.5, 0.9]))}


def test_fences_drop_outlier_and_null(spark):
    df = spark.createDataFrame([(float(v),) if v is not None else (None,) for v in [1, 2, 3, 4, 7, None]], "x double")
    kept, fences = clean.remove_outliers(df, ["x"])
    assert fences.bounds["x"][2:] == (-1.0, 7.0)
    assert sorted(r.x for r in kept.collect()) == [1.0, 2.0, 3.0, 4.0]


def test_zero_iqr_removes_every_row(spark):
    df = spark.createDataFrame([(5.0,)] * 4, "x double")
    assert clean.remove_outliers(df, ["x"])[0].count() == 0


def test_box_whiskers(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 7]], "x double")
    r = explore.box_stats(df, ["x"]).first()
    assert r.whisker_high == 7.0 and r.whisker_low == 1.0 and r.n_fliers == 0


def test_sparse_column_threshold_rounds_half_to_even(spark):
    assert clean.sparse_column_threshold(5, 0.5) == 2
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, None), (4, None), (5, None)], "a long, b double")
    assert clean.drop_sparse_columns(df, 0.5).columns == ["a", "b"]


def test_mode_prefers_smallest_on_tie(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), (None,)], "c string")
    fill = clean.fit_mode(df, ["c"])
    assert fill.values["c"] == "a"
    assert [r.c for r in fill.transform(df).collect()].count("a") == 3


def test_right_and_left_closed_bins(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    right = binning.histograms(df, ["x"], 2, "right", lower_shift=True).orderBy("bin").collect()
    left = binning.histograms(df, ["x"], 2, "left").orderBy("bin").collect()
    assert [r["count"] for r in right] == [2, 1]
    assert [r["count"] for r in left] == [1, 2]
    assert right[0].lower == pytest.approx(-0.01)


def test_null_label_is_kept(spark):
    df = spark.createDataFrame([(1, None), (2, "Cluster Home"), (3, "Condo")], "k long, d string")
    assert sorted(r.k for r in relational.exclude_values(df, "d", ["Cluster Home"]).collect()) == [1, 3]


def test_drop_all_zero_treats_null_as_nonzero(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (0.0, None), (-0.0, 0.0)], "a double, b double")
    assert relational.drop_all_zero(df, ["a", "b"]).count() == 2


def test_one_hot_drops_first_level(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), (None,)], "c string")
    out = scale.one_hot(df, ["c"])
    assert out.columns == ["c_b", "c_c"]
    assert sorted(tuple(r) for r in out.collect()) == [(0, 0), (0, 0), (0, 1), (1, 0)]


def test_minmax_uses_train_range(spark):
    train = spark.createDataFrame([(0.0,), (10.0,)], "x double")
    test = spark.createDataFrame([(20.0,)], "x double")
    s = scale.MinMaxScaler.fit(train, ["x"])
    assert s.transform(test).first().x == 2.0
    flat = scale.MinMaxScaler.fit(spark.createDataFrame([(5.0,), (5.0,)], "x double"), ["x"])
    assert flat.transform(spark.createDataFrame([(5.0,), (7.0,)], "x double")).collect()[1].x == 2.0


def test_quantile_scaler_is_exact_cdf(spark):
    train = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (4.0,)], "x double")
    rows = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (9.0,), (None,)], "x double")
    got = [r.x for r in scale.QuantileScaler.fit(train, ["x"]).transform(rows).orderBy(F.col("x").asc_nulls_last()).collect()]
    assert got == [0.0, 0.125, 0.5, 0.75, 1.0, None]


def test_regression_errors_example(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 4.0)], "y double, yhat double")
    m = {r.metric: r.model_metrics for r in evaluate.regression_errors(df).collect()}
    assert (m["SSE"], m["ESS"], m["TSS"]) == pytest.approx((2.0, 4.0, 6.0), rel=1e-12)
    b = evaluate.better_than_baseline(df).collect()
    assert {r.metric: r.baseline_metrics for r in b}["SSE"] == pytest.approx(2.0)
    assert not any(r.model_better for r in b)


def test_split_sizes_and_repeatability(spark):
    df = spark.range(0, 2003).withColumnRenamed("id", "k")
    a = split.assign_split(df, ["k"], seed=5)
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert counts == dict(zip(("train", "validate", "test"), split.stage_sizes(2003)))
    b = split.assign_split(df.repartition(7), ["k"], seed=5)
    assert a.exceptAll(b).count() == 0 and a.count() == 2003


def test_split_with_straddling_buckets(spark, monkeypatch):
    monkeypatch.setattr(split, "BUCKET_ROWS", 100)
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = split.assign_split(df, ["k"], seed=1)
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert counts == dict(zip(("train", "validate", "test"), split.stage_sizes(5000)))
    assert a.select("k").distinct().count() == 5000


def test_stratified_shares_within_one(spark):
    rows = [(i, "Yes" if i % 4 == 0 else "No") for i in range(1001)]
    df = spark.createDataFrame(rows, "k long, c string")
    out = split.assign_split(df, ["k"], stratify="c")
    got = {(r.split, r.c): r["count"] for r in out.groupBy("split", "c").count().collect()}
    n = {"Yes": 251, "No": 750}
    tr, va, te = split.stage_sizes(1001)
    for c in n:
        assert abs(got[("test", c)] - te * n[c] / 1001) < 1
    with pytest.raises(ValueError):
        split.assign_split(spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "k long, c string"), ["k"], stratify="c")


def test_spearman_matches_pandas(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"a": rng.integers(0, 5, 400).astype(float), "b": rng.normal(size=400),
                        "c": rng.integers(0, 50, 400).astype(float)})
    pdf.loc[::7, "a"] = np.nan
    pdf.loc[::11, "b"] = np.nan
    df = spark.createDataFrame(pdf)
    got = {(r.col_a, r.col_b): r.rho for r in explore.spearman_matrix(df, ["a", "b", "c"], target_rows=50).collect()}
    want = pdf.corr(method="spearman")
    for (x, y), rho in got.items():
        assert rho == pytest.approx(want.loc[x, y], abs=1e-9)


def test_f_survival_known_value(spark):
    assert selection.f_survival(4.9646027437307145, 1, 10) == pytest.approx(0.05, abs=1e-9)
    assert selection.f_survival(0.0, 1, 10) == 1.0
    assert selection.f_survival(float("inf"), 1, 10) == 0.0


def test_select_kbest_and_rfe_on_exact_data(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(500, 3))
    y = 3 * x[:, 0] + 0.5 * x[:, 1] + 0.01 * x[:, 2] + rng.normal(scale=0.1, size=500)
    pdf = pd.DataFrame({"f0": x[:, 0], "f1": x[:, 1], "f2": x[:, 2], "y": y})
    df = spark.createDataFrame(pdf)
    kb = {r.feature: r for r in selection.select_kbest(df, ["f0", "f1", "f2"], "y", 1).collect()}
    assert kb["f0"].selected and not kb["f1"].selected
    r = {row.feature: row.rank for row in selection.rfe(df, ["f0", "f1", "f2"], "y", 1).collect()}
    assert r == {"f0": 1, "f1": 2, "f2": 3}
    model = selection.LinearModel.fit(df, ["f0", "f1", "f2"], "y")
    ref = np.linalg.lstsq(np.column_stack([np.ones(500), x]), y, rcond=None)[0]
    assert model.intercept == pytest.approx(ref[0], abs=1e-8)
    assert list(model.coefficients) == pytest.approx(list(ref[1:]), abs=1e-8)


def test_constant_feature_scores_zero(spark):
    df = spark.createDataFrame([(1.0, float(i)) for i in range(10)], "c double, y double")
    r = selection.select_kbest(df, ["c"], "y", 1).first()
    assert (r.f_value, r.p_value) == (0.0, 1.0)


def test_latest_per_key_nulls_last_and_ties(spark):
    df = spark.createDataFrame(
        [(1, None, 10), (1, "2017-01-02", 11), (1, "2017-01-02", 12), (1, "0000-00-00", 13), (2, None, 20)],
        "k long, d string, id long")
    from tablewright.functions.dates import parse_calendar_date
    out = {r.k: r.id for r in relational.latest_per_key(df, "k", [parse_calendar_date("d"), F.col("id")], ["id", "d"]).collect()}
    assert out == {1: 12, 2: 20}


def test_distinct_counts_fold_negative_zero(spark):
    from tablewright.operators.profile import distinct_counts
    df = spark.createDataFrame([(0.0, "a"), (-0.0, "A"), (float("nan"), "a "), (None, None)], "x double, s string")
    got = {r.column: r.n_distinct for r in distinct_counts(df).collect()}
    assert got == {"x": 1, "s": 3}


def test_small_relational_helpers(spark):
    df = spark.createDataFrame([(1, 2.7, "x"), (2, None, "y"), (3, 1.0, None)], "k long, v double, s string")
    with pytest.raises(KeyError):
        relational.select_columns(df, ["nope"])
    with pytest.raises(ValueError):
        relational.rename_columns(df, {"v": "K"})
    assert relational.cast_columns(df, {"v": "int"}).orderBy("k").first().v == 2
    assert [r.k for r in relational.sort_rows(df, ["v"], ["k"]).collect()] == [1, 3, 2]
    t = relational.head_rows(df, ["k"], 2, transpose=True)
    assert t.count() == 6 and t.columns == ["row", "column", "value"]
    assert relational.keep_codes(df, "s", ["x", None]).count() == 2


def test_fact_join_isolates_hot_keys(spark):
    # One key holds most fact rows; a null key and an unmatched key are included.
    fact = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 1), (None, 2), (9, 3)], "k long, v long")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, d string")
    for how in ("inner", "left"):
        want = fact.join(dim, "k", how)
        got = relational.fact_join(fact, dim, "k", how, min_rows=100, isolate=True)
        assert got.columns == want.columns
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert [r.k for r in relational.hot_keys(fact, "k", 100).collect()] == [1]


def test_bounded_broadcast_checks_rows_and_bytes(spark):
    small = spark.createDataFrame([(1, "a"), (2, "b")], "k long, d string")
    wide_text = spark.createDataFrame([(1, "x" * 1000), (2, "y" * 1000)], "k long, d string")
    out = relational.bounded_broadcast([small, wide_text], max_rows=10, max_bytes=500)
    assert out[0] is not small and out[1] is wide_text
    assert relational.bounded_broadcast([small], max_rows=1)[0] is small


def test_bracket_search_over_several_rounds(spark, monkeypatch):
    monkeypatch.setattr(ranks, "GATHER_ROWS", 20)
    rng = np.random.default_rng(5)
    n = 20000
    x = rng.normal(size=n)
    x[rng.random(n) < 0.3] = 0.25          # a value shared by a third of the rows
    y = np.round(rng.exponential(size=n), 1)  # heavy ties everywhere
    y[::97] = np.nan
    pdf = pd.DataFrame({"x": x, "y": y})
    pdf.loc[::53, "x"] = None
    df = spark.createDataFrame(pdf)
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 0.999, 1.0]
    got = ranks.exact_quantiles(df, ["x", "y"], probs)
    for c in ("x", "y"):
        want = list(np.quantile(pdf[c].dropna(), probs))
        assert got[c] == pytest.approx(want, rel=0, abs=0)


def test_bracket_search_recovers_from_a_missed_sketch(spark, monkeypatch):
    real = ranks._bracket
    calls = []

    def wrong_first(grid, q, m):
        calls.append(1)
        return (1e9, 2e9, 5) if len(calls) == 1 else real(grid, q, m)

    monkeypatch.setattr(ranks, "_bracket", wrong_first)
    df = spark.createDataFrame([(float(v),) for v in range(101)], "x double")
    assert ranks.exact_quantiles(df, ["x"], [0.5])["x"] == [50.0]


def test_distinct_at_least_is_exact_near_threshold(spark):
    from tablewright.operators.profile import distinct_at_least
    rows = [(float(i % 9), float(i % 10), float(i), None) for i in range(500)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    assert distinct_at_least(df, ["a", "b", "c", "d"], 10) == {"a": False, "b": True, "c": True, "d": False}


def test_spearman_groups_by_missing_pattern(spark):
    rng = np.random.default_rng(9)
    n = 600
    pdf = pd.DataFrame({"a": rng.integers(0, 6, n).astype(float), "b": rng.normal(size=n),
                        "c": rng.integers(0, 40, n).astype(float), "d": rng.normal(size=n)})
    pdf.loc[::5, ["c", "d"]] = np.nan      # c and d share their missing rows
    pdf.loc[::7, "b"] = np.nan
    df = spark.createDataFrame(pdf)
    got = {(r.col_a, r.col_b): (r.n, r.rho) for r in explore.spearman_matrix(df, list(pdf.columns), 50).collect()}
    want = pdf.corr(method="spearman")
    for (x, y), (cnt, rho) in got.items():
        assert rho == pytest.approx(want.loc[x, y], abs=1e-9)
        assert cnt == int((pdf[x].notna() & pdf[y].notna()).sum())
    const = spark.createDataFrame([(1.0, float(i)) for i in range(5)], "k double, v double")
    assert explore.spearman_matrix(const, ["k", "v"]).first().rho is None


@pytest.mark.parametrize("edges, target_rows", [(4, 60), (4, 100_000), (1000, 60)])
def test_rank_correlations_of_values_between_edges(spark, edges, target_rows):
    rng = np.random.default_rng(4)
    n = 900
    pdf = pd.DataFrame({"a": rng.integers(0, 5, n).astype(float), "b": rng.normal(size=n).round(2),
                        "c": rng.integers(0, 300, n).astype(float), "d": rng.normal(size=n), "e": np.nan})
    pdf["d"] += pdf["b"]
    pdf.loc[::5, ["c", "d"]] = np.nan
    pdf.loc[::7, "b"] = np.nan
    df = spark.createDataFrame(pdf).repartition(3)
    got = rank_correlations(df, list(pdf.columns), target_rows, edges)
    want = pdf.corr(method="spearman").to_numpy()
    assert len(got) == 10
    for (i, j), (rows, rho) in got.items():
        assert rows == int((pdf.iloc[:, i].notna() & pdf.iloc[:, j].notna()).sum())
        assert rho == (None if j == 4 else pytest.approx(want[i, j], abs=1e-9))


def test_one_hot_orders_numeric_levels_by_value(spark):
    df = spark.createDataFrame([(10,), (2,), (3,), (None,)], "c long")
    assert scale.one_hot(df, ["c"]).columns == ["c_3", "c_10"]
