"""Jobs keep every row and every value they have no rule for.  The rows are made up for the tests."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.functions.scalars import blank_to_number, recode_values
from tablewright.operators import ranks, relational, scale
from tablewright.operators.split import assign_split, stage_sizes
from tablewright.plans import pipelines, sales
from tablewright.plans.customers import YES_NO_CODES, recode_encode_prep, subscriber_recoded_answers
from tablewright.sources.csv import read_csv_folder, write_csv_folder
from tablewright.sources.tables import read_table


def test_null_classes_are_split_like_others(spark):
    rows = spark.range(300).withColumn("kind", F.when(F.col("id") % 3 == 0, None).otherwise((F.col("id") % 3).cast("string")))
    out = assign_split(rows, ["id"], stratify="kind")
    assert out.count() == 300 and {r["count"] for r in out.groupBy("kind").count().collect()} == {100}


def test_set_sizes_follow_integer_arithmetic():
    assert stage_sizes(113) == (63, 27, 23)
    for n in range(0, 200_000, 7):
        kept = 8 * n // 10
        assert stage_sizes(n) == (7 * kept // 10, kept - 7 * kept // 10, n - kept)


def test_recoding_leaves_other_cells(spark):
    cells = ["Yes", "No", "No phone service", "Maybe", "yes", "Yes ", " ", None]
    rows = spark.createDataFrame([(i, x, "1.5", "a") for i, x in enumerate(cells)], "i int, answer string, paid string, plan string")
    want = ["1", "0", "0", "Maybe", "yes", "Yes ", " ", None]
    assert [r[0] for r in rows.orderBy("i").select(recode_values(F.col("answer"), YES_NO_CODES)).collect()] == want
    assert [r["answer"] for r in recode_encode_prep(rows, [], ["answer"], ["paid"], ["plan"]).orderBy("i").collect()] == want


def test_subscriber_answers_keep_columns_and_other_values(spark, root):
    before, after = read_table(spark, root, "subscribers"), subscriber_recoded_answers(spark, root)
    assert before.dtypes == after.dtypes
    want = before.toPandas().set_index("customer_id").replace({k: str(v) for k, v in YES_NO_CODES.items()}).sort_index()
    assert after.toPandas().set_index("customer_id").sort_index().equals(want)


def test_passengers_are_filled_and_encoded(spark, root):
    raw = read_table(spark, root, "passengers").toPandas()
    got = pipelines.passenger_impute_encode_prep(spark, root).toPandas()
    assert list(got.columns) == ["age", "party_size", "fare", "sex_male", "embark_town_Kelmouth", "embark_town_Norhaven"]
    assert sorted(got["age"]) == pytest.approx(sorted(raw["age"].fillna(raw["age"].mean())))
    assert got["sex_male"].sum() == (raw["sex"] == "male").sum() and got["embark_town_Norhaven"].sum() == (raw["embark_town"] == "Norhaven").sum()


def test_flowers_are_renamed_and_encoded(spark, root):
    got = pipelines.flower_rename_encode_prep(spark, root).toPandas()
    assert list(got.columns) == ["species", "sepal_length", "sepal_width", "petal_length", "petal_width", "species_palustris", "species_serotina"]
    assert (got["species_serotina"] == (got["species"] == "serotina")).all()


def test_csv_folders_return_every_text(spark):
    texts = ["a\nb", "a\r\nb", "\r", "\n", "\\N", "\\", "\\\\N", 'say "x", y', '"', " a ", " ", "", None, "#a", ",", "\\\"", "a\\"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(3)
    folder = tempfile.mkdtemp(prefix="csv-")
    write_csv_folder(rows, folder)
    assert [r.text for r in read_csv_folder(spark, folder, rows.schema).orderBy("i").collect()] == texts


def test_bad_numbers_are_reported(spark):
    rows = spark.createDataFrame([("1.5",), (" ",), (None,), ("many",)], "paid string")
    good = rows.where("paid is null or paid != 'many'")
    assert [r[0] for r in good.select(blank_to_number(F.col("paid"))).collect()] == [1.5, 0.0, None]
    assert [r[0] for r in rows.select(blank_to_number(F.col("paid"), invalid="null")).collect()] == [1.5, 0.0, None, None]
    with pytest.raises(Exception, match="many"):
        rows.select(blank_to_number(F.col("paid"))).collect()
    with pytest.raises(Exception, match="many"):
        relational.cast_columns(rows, {"paid": "double"}).collect()
    assert relational.cast_columns(rows, {"paid": "double"}, invalid="null").where("paid is null").count() == 3


def test_indicators_for_given_and_for_many_levels(spark):
    rows = spark.range(1200).select(F.concat(F.lit("v"), "id").alias("c"))
    assert len(scale.one_hot(rows, ["c"], drop_first=False).columns) == 1200
    assert scale.one_hot(rows, ["c"], levels={"c": ["v7", "v5", "v6"]}).columns == ["c_v6", "c_v7"]


@pytest.mark.parametrize("rows", [20_000, 100_000])
def test_quantiles_gather_few_values_beside_a_frequent_one(spark, monkeypatch, rows):
    # A tenth of the rows share a value that lies just below the first quartile.
    x = np.random.default_rng(3).random(rows)
    x[np.argsort(x)[int(rows * 0.149) : int(rows * 0.249)]] = np.sort(x)[int(rows * 0.249)]
    df = spark.createDataFrame(x.reshape(-1, 1).tolist(), "x double")
    monkeypatch.setattr(ranks, "GATHER_ROWS", 200)
    gathered, collect = [], type(df).collect
    monkeypatch.setattr(type(df), "collect", lambda self: gathered.append(collect(self)) or gathered[-1])
    assert ranks.exact_quantiles(df, ["x"], [0.25, 0.75])["x"] == list(np.quantile(x, [0.25, 0.75]))
    assert max(map(len, gathered)) <= 250


def test_sales_of_a_hot_parcel_can_be_split(spark, root):
    """Each side of the joins is shuffled and sorted with nothing between, which adaptive skew handling needs."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = sales.validate_sales(read_table(spark, root, "parcel_sales"), read_table(spark, root, "parcels"))
        plan = [x.strip(" :+-") for x in checked._jdf.queryExecution().executedPlan().toString().splitlines()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    sorts = [i for i, x in enumerate(plan) if x.startswith("Sort ")]
    assert len(sorts) == 4 and all(plan[i + 1].startswith("Exchange hashpartitioning(parcelid") for i in sorts)


def test_sales_of_busy_parcels_are_spread_over_tasks(spark):
    rows = spark.range(0, 9000, 1, 6).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).otherwise(F.col("id")).alias("parcelid"))
    rows = rows.unionByName(spark.createDataFrame([(-1, None)], rows.schema))
    parcels = spark.createDataFrame([(1,), (1,), (3,), (None,)], "parcelid long")
    found = sales.known_parcel_flag(rows, parcels, busy_rows=1000).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.id for r in found) == list(range(-1, 9000))
    assert all(r.known == (r.parcelid in (1, 3)) for r in found)
    assert all(len({r.task for r in found if r.parcelid == p}) == 6 for p in (1, 2))
