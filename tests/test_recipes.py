"""Values of the end-to-end recipes, worked out independently with pandas or by hand."""

import json

import numpy as np
import pandas as pd
import pytest

from tablewright.operators.split import stage_sizes
from tablewright.plans import cleaning, customers, exploration, models, pipelines
from tablewright.plans.property import FIPS_COUNTIES
from tablewright.sources.tables import read_table


def fences(values: pd.Series) -> tuple[float, float]:
    q1, q3 = np.quantile(values.dropna(), [0.25, 0.75])
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def section(report, name: str) -> list[dict]:
    return [json.loads(r["payload"]) for r in report.where(f"section = '{name}'").collect()]


def test_cleaning_drops_land_uses_then_columns_then_rows(spark):
    # Made-up parcels: without the cluster home, "c" is too sparse; with it, it would stay.
    rows = [(1, "House", 7, 1.0, 1.0, 1.0, 1.0), (2, "House", 7, 2.0, None, None, 1.0), (3, None, 7, 3.0, None, None, 1.0),
            (4, None, 7, 4.0, 4.0, None, 1.0), (5, "Cluster Home", 7, 5.0, 5.0, 5.0, 1.0)]
    df = spark.createDataFrame(
        rows, "parcelid long, propertylandusedesc string, heatingid int, a double, b double, c double, unwanted double")
    out = pipelines.data_prep(df, ["unwanted"])
    assert out.columns == ["parcelid", "propertylandusedesc", "a", "b"]
    assert sorted(map(tuple, out.collect())) == [(1, "House", 1.0, 1.0), (2, "House", 2.0, None), (4, None, 4.0, 4.0)]


def test_regression_rows(spark, root):
    parcels, sales = (read_table(spark, root, x).toPandas() for x in ("parcels", "parcel_sales"))
    homes = parcels[parcels["propertylandusetypeid"].isin([261, 279])].drop(columns="id")
    rows = sales[["parcelid", "id"]].dropna().merge(homes, on="parcelid")
    rows = rows[~((rows["bedroomcnt"] == 0) & (rows["bathroomcnt"] == 0))]
    inside = pd.Series(True, index=rows.index)
    for c in ["bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet", "taxvaluedollarcnt", "taxamount"]:
        low, high = fences(rows[c])
        inside &= (rows[c] > low) & (rows[c] < high)
    want = rows[inside].sort_values("id").reset_index(drop=True)

    got = pipelines.regression_prep(spark, root).toPandas().sort_values("sale_id").reset_index(drop=True)
    assert got["sale_id"].tolist() == want["id"].tolist()
    assert tuple(got["split"].value_counts()[["train", "validate", "test"]]) == stage_sizes(len(want))
    assert got["tax_value"].tolist() == want["taxvaluedollarcnt"].tolist()
    median = want.loc[got["split"] == "train", "yearbuilt"].median()
    built = np.floor(want["yearbuilt"].fillna(median))
    assert got["yearbuilt"].tolist() == built.tolist()
    assert got["property_age"].tolist() == (2017 - built).tolist()
    assert got["fips_location"].dropna().tolist() == want["fips"].map(FIPS_COUNTIES).dropna().tolist()


def test_summary_report_values(spark, root):
    shoppers = read_table(spark, root, "shoppers").toPandas()
    report = customers.shopper_summary_report(spark, root)
    assert [r["customer_id"] for r in section(report, "head")] == sorted(shoppers["customer_id"])[:3]
    missing = {r["column"]: r["num_rows_missing"] for r in section(report, "nulls_by_col")}
    assert missing == shoppers.isna().sum().to_dict()
    described = {r["column"]: r for r in section(report, "describe")}
    assert set(described) == set(customers.CUSTOMER_NUMERIC)
    for c, r in described.items():
        want = shoppers[c].describe()
        assert [r[k] for k in ("count", "mean", "std", "min", "q25", "q50", "q75", "max")] == pytest.approx(want.tolist())
    assert {r["value"]: r["n"] for r in section(report, "value_counts") if r["value"]} == shoppers["gender"].value_counts().to_dict()


def test_explore_report_holds_all_three_parts(spark, root):
    parcels = read_table(spark, root, "parcels").toPandas()
    report = exploration.explore_report(spark, root)
    assert {r[0] for r in report.select("section").distinct().collect()} == {"univariate", "bivariate", "spearman"}
    found = section(report, "spearman")
    names = [k for k, v in found[0].items() if isinstance(v, str)]
    (value,) = [k for k, v in found[0].items() if isinstance(v, float)]
    for r in found[:5]:
        a, b = (r[k] for k in names)
        want = parcels[[a, b]].corr(method="spearman").iloc[0, 1] if a != b else 1.0
        assert r[value] == pytest.approx(want, abs=1e-9)


def test_upper_outlier_histograms(spark, root):
    parcels = read_table(spark, root, "parcels").toPandas()
    got = cleaning.upper_outlier_histogram(spark, root).toPandas()
    for c, bins in got.groupby("column"):
        above = parcels[c].dropna() - fences(parcels[c])[1]
        counts, edges = np.histogram(above[above > 0], 10)
        bins = bins.sort_values("bin")
        assert bins["count"].tolist() == counts.tolist()
        assert bins["upper"].tolist() == pytest.approx(edges[1:].tolist())


def test_feature_report_joins_scores_and_ranks(spark, root):
    rows = read_table(spark, root, "parcels").select(*models.FEATURES, models.TARGET).toPandas().dropna()
    got = models.feature_selection_report(spark, root).toPandas().set_index("feature")
    r2 = rows[models.FEATURES].corrwith(rows[models.TARGET]) ** 2
    scores = r2 / (1 - r2) * (len(rows) - 2)
    assert got["f_value"].to_dict() == pytest.approx(scores.to_dict())
    assert set(got.index[got["kbest_selected"]]) == set(scores.nlargest(2).index)
    assert sorted(got["rfe_rank"]) == [1, 1, 2, 3, 4] and (got["rfe_selected"] == (got["rfe_rank"] == 1)).all()
