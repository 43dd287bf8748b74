"""Cleaning jobs over the parcel and customer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.missing import present_value
from tablewright.operators import clean, ranks
from tablewright.operators import relational as rel
from tablewright.plans.sql_text import present, quote, union_all
from tablewright.sources.tables import PARCEL_COLUMNS, PARCEL_NAMES, read_table

OUTLIER_COLUMNS = ["bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet", "taxvaluedollarcnt", "taxamount"]
CONTINUOUS_EXCLUDE = ["roomcnt", "latitude", "longitude", "censustractandblock"]
UPPER_COLUMNS = ["calculatedfinishedsquarefeet", "taxvaluedollarcnt", "lotsizesquarefeet"]
MODE_COLUMNS = ["buildingqualitytypeid", "regionidcity", "heatingorsystemdesc"]
PARCEL_NUMERIC = [n for n, t in PARCEL_COLUMNS if t.typeName() in ("long", "double")]


def drop_sparse_columns(spark: SparkSession, root: str, prop_required: float = 0.5) -> DataFrame:
    """Parcel columns with at least half the rows present."""
    return clean.drop_sparse_columns(read_table(spark, root, "parcels"), prop_required)


def drop_sparse_rows(spark: SparkSession, root: str, prop_required: float = 0.75) -> DataFrame:
    """Parcel rows with at least 75% of their columns present."""
    return clean.drop_sparse_rows(read_table(spark, root, "parcels"), prop_required)


def handle_missing_values(spark: SparkSession, root: str, prop_required_columns: float = 0.5,
                          prop_required_rows: float = 0.75) -> DataFrame:
    """Sparse parcel columns dropped, then sparse rows judged on the remaining columns."""
    return clean.handle_missing_values(read_table(spark, root, "parcels"), prop_required_columns,
                                       prop_required_rows)


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Shopper ages and incomes with missing values filled by the mean."""
    shoppers = read_table(spark, root, "shoppers")
    return clean.fit_mean(shoppers, ["age", "annual_income"]).transform(shoppers)


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    """Quality grade, city and heating description filled with their most frequent value."""
    parcels = read_table(spark, root, "parcels")
    heating = read_table(spark, root, "heatingorsystemtype")
    df = rel.lookup_enrich(parcels.select("parcelid", "buildingqualitytypeid", "regionidcity",
                                          "heatingorsystemtypeid"),
                           [(heating, "heatingorsystemtypeid", ["heatingorsystemdesc"])])
    df = df.select("parcelid", *MODE_COLUMNS)
    return clean.fit_mode(df, MODE_COLUMNS).transform(df)


def remove_outliers(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Parcels inside the Tukey fences of size, room counts, value and tax."""
    kept, _ = clean.remove_outliers(read_table(spark, root, "parcels"), OUTLIER_COLUMNS, k)
    return kept


def remove_outliers_continuous(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Parcels inside the fences of every continuous, mostly present column."""
    parcels = read_table(spark, root, "parcels")
    cols = clean.continuous_columns(parcels, min_distinct=10, min_present=0.5, exclude=CONTINUOUS_EXCLUDE)
    kept, _ = clean.remove_outliers(parcels, cols, k)
    return kept


def upper_outlier_distance(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """How far each parcel lies above the upper fence of size, value and lot."""
    parcels = read_table(spark, root, "parcels")
    out, _ = clean.upper_outlier_distances(parcels, UPPER_COLUMNS, k, keys=["parcelid"])
    return out


def upper_outlier_summary(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """How many parcels lie above each upper fence, and how far."""
    parcels = read_table(spark, root, "parcels")
    dist, _ = clean.upper_outlier_distances(parcels, UPPER_COLUMNS, k)
    names = [f"{c}_outliers_upper" for c in UPPER_COLUMNS]
    above = dist.select(*[F.when(F.col(n) > 0, F.col(n)).alias(c) for n, c in zip(names, UPPER_COLUMNS)])
    row = above.agg(*[
        a(c).alias(f"{k_}{i}") for i, c in enumerate(UPPER_COLUMNS)
        for k_, a in (("n", F.count), ("m", F.avg), ("s", F.stddev_samp), ("lo", F.min), ("hi", F.max))
    ]).first()
    qs = ranks.exact_quantiles(above, UPPER_COLUMNS, [0.25, 0.5, 0.75])
    rows = []
    for i, c in enumerate(UPPER_COLUMNS):
        n = row[f"n{i}"]
        rows.append((c, n, row[f"m{i}"], row[f"s{i}"] if n >= 2 else None, row[f"lo{i}"], *qs[c], row[f"hi{i}"]))
    return spark.createDataFrame(rows, "column string, n_upper bigint, mean double, std double, min double, "
                                       "q25 double, q50 double, q75 double, max double")


def upper_outlier_histogram(spark: SparkSession, root: str, k: float = 1.5, bins: int = 10) -> DataFrame:
    """Ten-bin histograms of how far parcels lie above each upper fence
    (parcels above the fence only), the chart behind the outlier summary."""
    from tablewright.operators import binning

    parcels = read_table(spark, root, "parcels")
    dist, _ = clean.upper_outlier_distances(parcels, UPPER_COLUMNS, k)
    names = [f"{c}_outliers_upper" for c in UPPER_COLUMNS]
    above = dist.select(*[F.when(F.col(n) > 0, F.col(n)).alias(c) for n, c in zip(names, UPPER_COLUMNS)])
    return binning.histograms(above, UPPER_COLUMNS, bins, "left")


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

_PRESENT_SUM = " + ".join(
    f"CAST({present(c, c in PARCEL_NUMERIC)} IS NOT NULL AS INTEGER)" for c, _ in PARCEL_COLUMNS
)
DROP_SPARSE_ROWS_SQL = f"SELECT * FROM parcels WHERE {_PRESENT_SUM} >= {round(0.75 * len(PARCEL_COLUMNS))}"

IMPUTE_MEAN_SQL = """
SELECT customer_id, gender,
  coalesce(CAST(age AS DOUBLE), (SELECT avg(age) FROM shoppers)) AS age,
  coalesce(CAST(annual_income AS DOUBLE), (SELECT avg(annual_income) FROM shoppers)) AS annual_income,
  spending_score
FROM shoppers
"""


def _mode_sql(col: str, source: str) -> str:
    return (f"(SELECT {col} FROM {source} WHERE {col} IS NOT NULL GROUP BY {col} "
            f"ORDER BY count(*) DESC, {col} LIMIT 1)")


_MODE_SOURCE = "(SELECT p.parcelid, p.buildingqualitytypeid, p.regionidcity, h.heatingorsystemdesc " \
               "FROM parcels p LEFT JOIN heatingorsystemtype h USING (heatingorsystemtypeid))"
IMPUTE_MODE_SQL = f"""
SELECT parcelid,
  coalesce(buildingqualitytypeid, {_mode_sql('buildingqualitytypeid', _MODE_SOURCE)}) AS buildingqualitytypeid,
  coalesce(regionidcity, {_mode_sql('regionidcity', _MODE_SOURCE)}) AS regionidcity,
  coalesce(heatingorsystemdesc, {_mode_sql('heatingorsystemdesc', _MODE_SOURCE)}) AS heatingorsystemdesc
FROM {_MODE_SOURCE} src
"""


def _fence_sql(cols, k=1.5):
    q = union_all([
        f"SELECT {quote(c)} AS c, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 "
        f"FROM (SELECT {present(c)} AS x FROM parcels)" for c in cols
    ])
    return f"(SELECT c, q1 - {k} * (q3 - q1) AS lo, q3 + {k} * (q3 - q1) AS hi FROM ({q}))"


def _inside_sql(cols):
    f = _fence_sql(cols)
    return " AND ".join(
        f"coalesce({present(c)} > (SELECT lo FROM {f} WHERE c = {quote(c)}) AND "
        f"{present(c)} < (SELECT hi FROM {f} WHERE c = {quote(c)}), false)" for c in cols
    )


REMOVE_OUTLIERS_SQL = f"SELECT * FROM parcels WHERE {_inside_sql(OUTLIER_COLUMNS)}"

UPPER_OUTLIER_DISTANCE_SQL = "SELECT parcelid, " + ", ".join(
    f"CASE WHEN {present(c)} IS NULL THEN NULL ELSE greatest({present(c)} - "
    f"(SELECT hi FROM {_fence_sql(UPPER_COLUMNS)} WHERE c = {quote(c)}), 0.0) END AS {c}_outliers_upper"
    for c in UPPER_COLUMNS
) + " FROM parcels"

UPPER_OUTLIER_SUMMARY_SQL = union_all([
    f"SELECT {quote(c)} AS \"column\", count(d) AS n_upper, avg(d) AS mean, stddev_samp(d) AS std, min(d) AS min, "
    f"quantile_cont(d, 0.25) AS q25, quantile_cont(d, 0.5) AS q50, quantile_cont(d, 0.75) AS q75, max(d) AS max "
    f"FROM (SELECT CASE WHEN {c}_outliers_upper > 0 THEN {c}_outliers_upper END AS d "
    f"FROM ({UPPER_OUTLIER_DISTANCE_SQL}))"
    for c in UPPER_COLUMNS
])
