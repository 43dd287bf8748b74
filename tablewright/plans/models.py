"""Feature selection jobs on the property table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import selection
from tablewright.sources.tables import read_table

FEATURES = ["bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet", "yearbuilt", "lotsizesquarefeet"]
TARGET = "taxvaluedollarcnt"


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Parcels with every feature and the target present."""
    parcels = read_table(spark, root, "parcels").select("parcelid", *FEATURES, TARGET)
    return selection.complete_rows(parcels, FEATURES + [TARGET])


def select_kbest(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """F scores of the property features against assessed value; best k selected."""
    return selection.select_kbest(feature_matrix(spark, root), FEATURES, TARGET, k)


def rfe(spark: SparkSession, root: str, n_select: int = 2) -> DataFrame:
    """Recursive-elimination ranks of the property features."""
    return selection.rfe(feature_matrix(spark, root), FEATURES, TARGET, n_select)


def feature_selection_report(spark: SparkSession, root: str, k: int = 2, n_select: int = 2) -> DataFrame:
    """F scores and elimination ranks side by side, on the same rows."""
    return selection.feature_selection_report(feature_matrix(spark, root), FEATURES, TARGET, k, n_select)


def value_model_cross_validation(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """How well assessed value is predicted for unseen parcels, by number of features; folds by parcel number."""
    rows = feature_matrix(spark, root).withColumn("fold", F.pmod("parcelid", F.lit(folds)).cast("int"))
    return selection.cross_validate(rows, FEATURES, TARGET, "fold")
