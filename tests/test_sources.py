"""Sources and sinks: CSV round trips, versioned folders, caches, JDBC checks."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablewright.sources import jdbc, versioned
from tablewright.sources.cache import read_through_cache
from tablewright.sources.csv import read_csv_folder, write_csv_folder, read_csv_export


def test_csv_round_trip_keeps_spaces_and_nulls(spark):
    # Made-up rows for the test: blank, padded, empty and missing text.
    rows = [("a", " ", 1.5), ("b", "  padded ", None), ("c", "", 2.0), ("d", None, -0.25), ("e", 'quote "x"', 1e-300)]
    df = spark.createDataFrame(rows, "k string, t string, v double")
    root = tempfile.mkdtemp(prefix="csv-")
    write_csv_folder(df, f"{root}/out")
    back = read_csv_folder(spark, f"{root}/out", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_export_with_saved_index(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write(",customer_id,gender,age\n0,1,Female,30\n1,2,,\n2,3,male,41\n")
    df = read_csv_export(spark, folder, spark.createDataFrame([], "customer_id long, gender string, age long").schema)
    assert df.columns == ["customer_id", "gender", "age"]
    assert sorted(df.collect()) == [(1, "Female", 30), (2, None, None), (3, "male", 41)]


def test_partial_version_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="ver-")
    first = versioned.write_version(spark.range(3), root)
    os.makedirs(os.path.join(root, "v00000000000000000009-partial"))
    assert versioned.latest_complete(spark, root)[1] == first
    second = versioned.write_version(spark.range(5), root)
    assert versioned.read_latest(spark, root).count() == 5 and second.split("/")[-1].startswith("v00000000000000000010")


def test_read_through_cache_hit_and_refresh(spark):
    root = tempfile.mkdtemp(prefix="cache-")
    calls = []

    def build():
        calls.append(1)
        return spark.range(4).withColumn("v", F.col("id") * 2)

    cold = read_through_cache(spark, f"{root}/c", build)
    warm = read_through_cache(spark, f"{root}/c", build)
    assert len(calls) == 1 and cold.schema == warm.schema and sorted(cold.collect()) == sorted(warm.collect())
    read_through_cache(spark, f"{root}/c", build, refresh=True)
    assert len(calls) == 2


def test_jdbc_identifiers_and_credentials():
    # User names, passwords and hosts below are made up for the test.
    assert jdbc.validate_identifier("schema.parcels") == "schema.parcels"
    for bad in ["parcels; drop table x", "a b", "1abc", "", "a.b.c"]:
        with pytest.raises(ValueError):
            jdbc.validate_identifier(bad)
    with pytest.raises(ValueError):
        jdbc._check_url("jdbc:mysql://user:secret@host/db")
    with pytest.raises(ValueError):
        jdbc._check_url("jdbc:postgresql://host/db?user=u&password=p")
    props = jdbc.connection_properties("u", "p")
    assert props["user"] == "u" and props["password"] == "p"
    assert "WHERE p.propertylandusetypeid IN (261, 279)" in jdbc.single_family_extract_query()


def test_jdbc_queries_split_into_ranges_need_bounds(spark):
    # The address is made up for the test; nothing is connected to.
    assert jdbc.as_subquery(" SELECT a FROM t; ") == "(SELECT a FROM t) extract_rows"
    with pytest.raises(ValueError, match="lower_bound"):
        jdbc.jdbc_query_scan(spark, "jdbc:postgresql://host/db", "SELECT a FROM t", partition_column="a")
    with pytest.raises(ValueError, match="identifier"):
        jdbc.jdbc_query_scan(spark, "jdbc:postgresql://host/db", "SELECT a FROM t", partition_column="a; b")
