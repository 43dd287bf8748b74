"""The churn model's optimum and the rules that good segments keep."""

import glob
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.operators import scale
from tablewright.operators.logistic import LogisticModel
from tablewright.operators.segments import Segments
from tablewright.plans import customers
from tablewright.session import work_dir
from tablewright.sources.tables import read_table
from tests.conftest import data_dir


def gradient(x, y, model):
    beta = np.array([model.intercept, *model.weights])
    x = np.column_stack((np.ones(len(x)), x))
    return x.T @ (1 / (1 + np.exp(-x @ beta)) - y) + np.array([0, *model.weights])


def test_churn_model_is_at_its_optimum(spark):
    root = data_dir("sf0.1")  # the holdout sets of a smaller table are left to chance
    out = work_dir(spark, "tests/churn", fresh=True)
    scored, model = customers.fit_churn_model(read_table(spark, root, "subscribers"), out)
    rows = scored.toPandas()
    assert sorted(rows["split"].unique()) == ["test", "train", "validate"]
    coded, features = customers.churn_features(read_table(spark, root, "subscribers"))
    data = coded.toPandas().merge(rows[["customer_id", "split", "p_churn"]], on="customer_id")
    train = data[data["split"] == "train"]
    low, high = train[features].min(), train[features].max()
    x = (data[features] - low) / (high - low).replace(0, 1)
    inside = (data["split"] == "train").to_numpy()
    assert np.abs(gradient(x[inside].to_numpy(float), train["churn"].to_numpy(), model)).max() < 1e-6
    score = model.intercept + x.to_numpy(float) @ np.array(model.weights)
    assert np.allclose(data["p_churn"], 1 / (1 + np.exp(-score)))
    stored = spark.read.parquet(f"{out}/model/*").toPandas()
    assert sorted(stored["term"]) == sorted(["(intercept)", *features])
    loss = spark.read.parquet(f"{out}/log_loss/*").toPandas()
    assert sorted(loss["split"]) == ["test", "validate"]
    assert (loss["log_loss"] < loss["constant_log_loss"]).all()


def test_separable_labels_still_have_an_optimum(spark):
    rows = [(float(i > 20) * 5, float(i % 3), int(i > 20)) for i in range(60)]
    model = LogisticModel.fit(spark.createDataFrame(rows, "a double, b double, y int").repartition(4), ["a", "b"], "y")
    data = np.array(rows)
    assert np.abs(gradient(data[:, :2], data[:, 2], model)).max() < 1e-6
    with pytest.raises(ValueError, match="needs rows"):
        LogisticModel.fit(spark.createDataFrame([(1.0, 1)], "a double, y int"), ["a"], "y")


def assert_good_segments(x, segment, k):
    low, high = x.min(axis=0), x.max(axis=0)
    x = (x - low) / np.where(high > low, high - low, 1)
    assert sorted(set(segment)) == list(range(1, k + 1))
    centres = np.stack([x[segment == s].mean(axis=0) for s in range(1, k + 1)])
    distance = np.linalg.norm(x[:, None] - centres, axis=2)
    own = distance[np.arange(len(x)), segment - 1]
    assert (own - distance.min(axis=1)).max() <= 0.01
    return (own**2).sum() / max(((x - x.mean(axis=0)) ** 2).sum(), 1e-12)


def test_shopper_segments(spark, root):
    out = work_dir(spark, "tests/segments", fresh=True)
    shoppers = read_table(spark, root, "shoppers")
    got = customers.segment_shoppers(shoppers, out).toPandas()
    rows = shoppers.toPandas().merge(got, on="customer_id")
    assert len(rows) == len(got)
    x = rows[customers.CUSTOMER_NUMERIC].to_numpy(float)
    assert assert_good_segments(x, rows["segment"].to_numpy(), 5) <= 0.5
    assert rows.groupby(customers.CUSTOMER_NUMERIC)["segment"].nunique().max() == 1
    again = customers.segment_shoppers(shoppers.orderBy(F.desc("customer_id")).repartition(13), out).toPandas()
    assert got.sort_values("customer_id").values.tolist() == again.sort_values("customer_id").values.tolist()
    described = spark.read.parquet(glob.glob(f"{out.removeprefix('file://')}/segments/*")[0]).toPandas()
    assert described["customers"].sum() == len(rows)


@pytest.mark.parametrize("points", [1, 4, 5, 7])
def test_few_distinct_points(spark, points):
    rows = [(i, 10 * (i % points), i % points % 2) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, a long, b long")
    segment = df.select("*", Segments.fit(df, ["a", "b"], 5, 3).number().alias("segment")).toPandas()
    assert_good_segments(segment[["a", "b"]].to_numpy(float), segment["segment"].to_numpy(), min(points, 5))


def test_no_rows(spark):
    df = spark.createDataFrame([], "a long, b long")
    assert df.select(Segments.fit(df, ["a", "b"], 5, 3).number()).collect() == []


def test_too_many_levels_are_an_error(spark):
    df = spark.createDataFrame([(str(i), "x") for i, _ in zip(range(scale.MAX_LEVELS + 1), itertools.repeat(0))], "a string, b string")
    with pytest.raises(ValueError, match="a has more than"):
        scale.one_hot(df, ["a", "b"])
