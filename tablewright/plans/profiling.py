"""Profiling jobs over the parcel, sales and customer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.missing import numeric_columns
from tablewright.operators import binning, profile, ranks
from tablewright.operators.clean import iqr_fences_table
from tablewright.plans.sql_text import present, quote, union_all
from tablewright.sources.tables import PARCEL_COLUMNS, read_table

PARCEL_NUMERIC = [n for n, t in PARCEL_COLUMNS if t.typeName() in ("long", "double")]
PARCEL_TEXT = [n for n, t in PARCEL_COLUMNS if t.typeName() == "string"]
ID_COLUMNS = ("id", "parcelid")
CUSTOMER_NUMERIC = ["age", "annual_income", "spending_score"]


def column_info(spark: SparkSession, root: str) -> DataFrame:
    """Type and present-value count of every parcel column."""
    return profile.column_info(read_table(spark, root, "parcels"))


def nulls_by_col(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells per parcel column and their share."""
    return profile.nulls_by_col(read_table(spark, root, "parcels"))


def nulls_by_row(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells of every parcel row and their share."""
    return profile.nulls_by_row(read_table(spark, root, "parcels"), ["parcelid"])


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct present values per parcel column."""
    return profile.distinct_counts(read_table(spark, root, "parcels"))


def classify_columns(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """Categorical or numeric role of every parcel column."""
    return profile.classify_columns(read_table(spark, root, "parcels"), threshold)


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of the parcel text values, most frequent first."""
    return profile.value_frequencies(read_table(spark, root, "parcels"), PARCEL_TEXT)


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of the numeric parcel columns."""
    return profile.describe_numeric(read_table(spark, root, "parcels"))


def quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles of the numeric parcel columns."""
    return profile.quantile_table(read_table(spark, root, "parcels"))


def iqr_fences(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Tukey fences of the numeric parcel columns."""
    parcels = read_table(spark, root, "parcels")
    return iqr_fences_table(parcels, numeric_columns(parcels), k)


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimates of distinct values per column of parcels and sales."""
    rows = []
    for table in ("parcels", "parcel_sales"):
        df = read_table(spark, root, table)
        rows += [(table, c, v) for c, v in profile.approx_distinct_counts(df)]
    return spark.createDataFrame(rows, "table string, column string, n_distinct_est double")


def approx_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch quartiles for tables too large for exact ranks (one pass each)."""
    rows = []
    for table in ("parcels", "parcel_sales"):
        df = read_table(spark, root, table)
        cols = [c for c in numeric_columns(df) if c not in ID_COLUMNS]
        qs = ranks.approx_quantiles(df, cols, [0.25, 0.5, 0.75])
        rows += [(table, c, *qs[c]) for c in cols]
    return spark.createDataFrame(rows, "table string, column string, q25 double, q50 double, q75 double")


def binned_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ten right-closed equal-width bins of the customer columns, empty bins kept."""
    shoppers = read_table(spark, root, "shoppers")
    return binning.histograms(shoppers, CUSTOMER_NUMERIC, 10, closed="right", lower_shift=True)


# ---------------------------------------------------------------- cross-check SQL (DuckDB)


def _parcel_type(c: str) -> str:
    return dict(PARCEL_COLUMNS)[c].simpleString()


COLUMN_INFO_SQL = union_all([
    f"SELECT {quote(c)} AS \"column\", {quote(_parcel_type(c))} AS data_type, "
    f"count({present(c, c in PARCEL_NUMERIC)}) AS non_missing, count(*) AS n_rows FROM parcels"
    for c, _ in PARCEL_COLUMNS
])

NULLS_BY_COL_SQL = union_all([
    f"SELECT {quote(c)} AS \"column\", count(*) - count({present(c, c in PARCEL_NUMERIC)}) AS num_rows_missing, "
    f"100.0 * (count(*) - count({present(c, c in PARCEL_NUMERIC)})) / count(*) AS percent_rows_missing FROM parcels"
    for c, _ in PARCEL_COLUMNS
])

_MISSING_SUM = " + ".join(
    f"CAST({present(c, c in PARCEL_NUMERIC)} IS NULL AS INTEGER)" for c, _ in PARCEL_COLUMNS
)
NULLS_BY_ROW_SQL = f"""
SELECT parcelid, CAST({_MISSING_SUM} AS INTEGER) AS num_cols_missing,
       100.0 * ({_MISSING_SUM}) / {len(PARCEL_COLUMNS)} AS percent_cols_missing
FROM parcels
"""

DISTINCT_COUNTS_SQL = union_all([
    f"SELECT {quote(c)} AS \"column\", CAST(count(DISTINCT {present(c, c in PARCEL_NUMERIC)}) AS BIGINT) AS n_distinct FROM parcels"
    for c, _ in PARCEL_COLUMNS
])

CLASSIFY_COLUMNS_SQL = f"""
SELECT "column", n_distinct,
  CASE WHEN "column" IN ({", ".join(quote(c) for c in PARCEL_TEXT)}) OR n_distinct < 10
       THEN 'categorical' ELSE 'numeric' END AS role
FROM ({DISTINCT_COUNTS_SQL})
"""

VALUE_COUNTS_SQL = f"""
SELECT "column", value, n, CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS INTEGER) AS rank
FROM ({union_all([
    f"SELECT {quote(c)} AS \"column\", {c} AS value, count(*) AS n FROM parcels WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in PARCEL_TEXT
])})
"""

DESCRIBE_NUMERIC_SQL = union_all([
    f"SELECT {quote(c)} AS \"column\", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, "
    f"min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, "
    f"quantile_cont(x, 0.75) AS q75, max(x) AS max FROM (SELECT {present(c)} AS x FROM parcels)"
    for c in PARCEL_NUMERIC
])

QUANTILES_SQL = union_all([
    f"SELECT {quote(c)} AS \"column\", quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, "
    f"quantile_cont(x, 0.75) AS q75 FROM (SELECT {present(c)} AS x FROM parcels)"
    for c in PARCEL_NUMERIC
])

IQR_FENCES_SQL = f"""
SELECT "column", q25 AS q1, q75 AS q3, q25 - 1.5 * (q75 - q25) AS lower, q75 + 1.5 * (q75 - q25) AS upper
FROM ({QUANTILES_SQL})
"""


def _binned_counts_sql() -> str:
    parts = []
    for c in CUSTOMER_NUMERIC:
        e = "(lo + {i} * (hi - lo) / 10)"
        inner = " + ".join(f"CAST(x > {e.format(i=i)} AS INTEGER)" for i in range(1, 10))
        parts.append(f"""
SELECT {quote(c)} AS "column", b.bin,
  CASE WHEN b.bin = 1 THEN lo - 0.001 * (hi - lo) ELSE lo + (b.bin - 1) * (hi - lo) / 10 END AS lower,
  lo + b.bin * (hi - lo) / 10 AS upper,
  CAST(count(v.x) AS BIGINT) AS count
FROM (SELECT min({c})::DOUBLE AS lo, max({c})::DOUBLE AS hi FROM shoppers) r
CROSS JOIN (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(10)) b
LEFT JOIN (SELECT {c}::DOUBLE AS x FROM shoppers WHERE {c} IS NOT NULL) v
  ON 1 + ({inner}) = b.bin
GROUP BY b.bin, lo, hi""")
    return union_all(parts)


BINNED_COUNTS_SQL = _binned_counts_sql()
