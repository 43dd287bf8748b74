"""Sale histories, models of values and errors, and copies that know their inputs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tablewright.operators import selection
from tablewright.plans import models, sale_errors
from tablewright.session import work_dir
from tablewright.sources.cache import cache_by_content, content_fingerprint
from tests.oracle import assert_matches_sql


def test_sale_history(spark, root, odd_root):
    assert_matches_sql(sale_errors.sale_history_features(spark, root), sale_errors.SALE_HISTORY_FEATURES_SQL, root)
    assert_matches_sql(sale_errors.sale_history_features(spark, odd_root), sale_errors.SALE_HISTORY_FEATURES_SQL, odd_root)


def test_sale_error_model_is_at_its_optimum(spark, root):
    scored = sale_errors.sale_error_model(spark, root).toPandas().set_index("id")
    parcels = spark.read.parquet(f"{root}/parcels.parquet").select("parcelid", *sale_errors.PARCEL_FEATURES)
    rows = sale_errors.sale_history_features(spark, root).join(parcels, "parcelid").toPandas().set_index("id").loc[scored.index]
    train = (scored["split"] == "train").to_numpy()
    assert 0 < train.sum() < len(train)
    x = rows[sale_errors.ERROR_FEATURES].astype(float)
    x = x.fillna(x[train].median())
    low, high = x[train].min(), x[train].max()
    x = ((x - low) / (high - low).replace(0, 1)).to_numpy()
    y = rows["logerror"].to_numpy()
    a = np.column_stack((np.ones(train.sum()), x[train]))
    beta = np.linalg.solve(a.T @ a + np.diag([0.0] + [1.0] * x.shape[1]), a.T @ y[train])
    assert np.allclose(scored["predicted_logerror"], beta[0] + x @ beta[1:], atol=1e-8)


def test_cross_validation_equals_refitting(spark, root):
    got = models.value_model_cross_validation(spark, root).toPandas().set_index(["n_features", "fold"])
    rows = models.feature_matrix(spark, root).toPandas()
    fold, squares = rows["parcelid"] % 5, {}
    for f in range(5):
        train, own, alive = rows[fold != f], rows[fold == f], list(models.FEATURES)
        while alive:
            a = np.column_stack((np.ones(len(train)), train[alive]))
            norm = np.abs(a).max(axis=0)
            beta = np.linalg.lstsq(a / norm, train[models.TARGET], rcond=None)[0] / norm
            error = own[models.TARGET] - beta[0] - own[alive].to_numpy() @ beta[1:]
            r = got.loc[len(alive), f]
            assert (r["features"], r["n_rows"]) == (",".join(alive), len(own))
            assert np.isclose(r["rmse"], np.sqrt((error**2).mean()))
            assert np.isclose(r["baseline_rmse"], own[models.TARGET].std(ddof=0))
            squares[len(alive)] = squares.get(len(alive), 0) + (error**2).sum()
            alive.pop(int(np.argmin(np.abs(beta[1:]))))
    for k, total in squares.items():
        assert np.allclose(got.loc[k, "pooled_rmse"], np.sqrt(total / len(rows)))
        assert got.loc[k, "chosen"].eq(k == min(squares, key=squares.get)).all()


def test_a_copy_is_used_only_for_the_same_rows(spark):
    rows = [(1, "a", None), (2, None, "a"), (2, None, "a"), (3, "b", "b")]
    path, built = work_dir(spark, "tests/by_content", fresh=True), []

    def ask(rows, parts=1):
        df = spark.createDataFrame(rows, "k int, a string, b string").repartition(parts)

        def build():
            built.append(rows)
            return df.agg(F.count(F.lit(1)).alias("n"))

        return cache_by_content(spark, path, {"t": df}, build).first()["n"]

    assert ask(rows) == 4 and ask(rows[::-1], 3) == 4 and len(built) == 1
    changes = [rows[:3], rows[:2] + rows[3:], rows + rows[:1], [(1, None, "a"), *rows[1:]], [(1, "a", ""), *rows[1:]], []]
    for n, changed in enumerate(changes, 2):
        assert ask(changed) == len(changed) and len(built) == n
    assert ask(rows) == 4 and len(built) == 7


def test_tables_are_told_apart(spark):
    a, b = spark.range(3), spark.range(4)
    assert content_fingerprint({"x": a, "y": b}) != content_fingerprint({"x": b, "y": a})


def test_moments_of_batches_add_up():
    rng = np.random.default_rng(5)
    x = rng.normal(1e6, 1.0, (900, 3))
    x[:, 2] += x[:, 0]
    there = rng.random(x.shape) < 0.8
    table = pa.table({f"c{i}": pa.array(x[:, i], mask=~there[:, i]) for i in range(3)})
    (found,) = selection._co_moments(iter(table.to_batches(max_chunksize=100)))
    row = found.to_pylist()[0]
    assert row["n"] == 900
    for k, (i, j) in enumerate((i, j) for i in range(3) for j in range(3)):
        both = there[:, i] & there[:, j]
        assert row["both"][k] == both.sum()
        assert np.isclose(row["mean"][k], x[both, i].mean(), rtol=1e-12)
        assert np.isclose(row["dev"][k] / both.sum(), np.cov(x[both, i], x[both, j], bias=True)[0, 1], rtol=1e-6)
