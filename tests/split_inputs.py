"""Helpers that build split-labelled input inside the tests themselves."""

from pyspark.sql import functions as F

from tablewright.operators import scale
from tablewright.sources.tables import read_table


def scale_compare_rows(spark, root):
    train = read_table(spark, root, "shoppers").where(F.pmod(F.col("customer_id"), F.lit(10)) < 6)
    return scale.scale_compare(train, ["age", "annual_income", "spending_score"]).collect()
