"""Exploration jobs: the data behind histograms, box plots, bar and scatter
charts and the rank-correlation heat map of the main property columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.missing import numeric_columns, text_columns
from tablewright.operators import binning, bootstrap, explore, profile
from tablewright.plans.sql_text import present, quote, union_all
from tablewright.sources.tables import read_table

MAIN_COLUMNS = ["bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet", "taxvaluedollarcnt", "yearbuilt"]
PROFILE_COLUMNS = MAIN_COLUMNS + ["fips", "propertycountylandusecode"]
SPEARMAN_COLUMNS = ["bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet",
                    "yearbuilt", "taxvaluedollarcnt", "taxamount"]
TARGET = "taxvaluedollarcnt"


def histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten-bin histograms of the main property columns."""
    return binning.histograms(read_table(spark, root, "parcels"), MAIN_COLUMNS, 10, "left")


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of the main property columns."""
    return explore.box_stats(read_table(spark, root, "parcels"), MAIN_COLUMNS)


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Parcels per county code."""
    return explore.category_counts(read_table(spark, root, "parcels"), "fips")


def target_mean_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean assessed value per bedroom count with a 95% interval."""
    return explore.target_mean_by_category(read_table(spark, root, "parcels"), "bedroomcnt", TARGET)


def scatter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Binned scatter of living area against assessed value."""
    return explore.scatter_bins(read_table(spark, root, "parcels"), "calculatedfinishedsquarefeet", TARGET)


def spearman_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Rank correlation of each pair of the main numeric property columns."""
    return explore.spearman_matrix(read_table(spark, root, "parcels"), SPEARMAN_COLUMNS)


def univariate_profile(spark: SparkSession, root: str) -> DataFrame:
    """Value counts or histograms of the profile columns, by role."""
    return explore.univariate_profile(read_table(spark, root, "parcels"), PROFILE_COLUMNS)


def bivariate_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each profile column against assessed value, by role."""
    return explore.bivariate_profile(read_table(spark, root, "parcels"), PROFILE_COLUMNS, TARGET)


def bootstrap_category_means(spark: SparkSession, root: str, seed: int = 1349) -> DataFrame:
    """Mean assessed value per level of every categorical property column, with its bootstrap interval.

    Categorical are text columns and those with fewer than ten different values.
    """
    parcels = read_table(spark, root, "parcels")
    numbers = [c for c in numeric_columns(parcels) if c not in ("parcelid", TARGET)]
    many = profile.distinct_at_least(parcels, numbers, 10)
    columns = [*text_columns(parcels), *(c for c in numbers if not many[c])]
    return bootstrap.mean_intervals(parcels, columns, TARGET, "parcelid", seed)


def explore_report(spark: SparkSession, root: str) -> DataFrame:
    """Univariate and bivariate profiles plus rank correlations in one long table.

    ``section`` names the part; ``payload`` holds each part's row as JSON so
    the three differently shaped tables travel together.
    """
    parcels = read_table(spark, root, "parcels")
    parts = [
        ("univariate", explore.univariate_profile(parcels, PROFILE_COLUMNS)),
        ("bivariate", explore.bivariate_profile(parcels, PROFILE_COLUMNS, TARGET)),
        ("spearman", explore.spearman_matrix(parcels, SPEARMAN_COLUMNS)),
    ]
    out = None
    for name, df in parts:
        one = df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("payload"))
        out = one if out is None else out.unionByName(one)
    return out


# ---------------------------------------------------------------- cross-check SQL (DuckDB)


def _hist_sql(c: str) -> str:
    x = present(c)
    e = "(lo + {i} * (hi - lo) / 10)"
    inner = " + ".join(f"CAST(x >= {e.format(i=i)} AS INTEGER)" for i in range(1, 10))
    return f"""
SELECT {quote(c)} AS "column", b.bin, lo + (b.bin - 1) * (hi - lo) / 10 AS lower,
       lo + b.bin * (hi - lo) / 10 AS upper, CAST(count(v.x) AS BIGINT) AS count
FROM (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM (SELECT {x} AS x FROM parcels)) r
CROSS JOIN (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(10)) b
LEFT JOIN (SELECT {x} AS x FROM parcels WHERE {x} IS NOT NULL) v ON 1 + ({inner}) = b.bin
GROUP BY b.bin, lo, hi"""


HISTOGRAM_SQL = union_all([_hist_sql(c) for c in MAIN_COLUMNS])


def _box_sql(c: str) -> str:
    x = present(c)
    return f"""
SELECT {quote(c)} AS "column", q1, med AS median, q3,
  (SELECT min(x) FROM (SELECT {x} AS x FROM parcels) WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  (SELECT max(x) FROM (SELECT {x} AS x FROM parcels) WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  (SELECT count(*) FROM (SELECT {x} AS x FROM parcels)
    WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_fliers
FROM (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3
      FROM (SELECT {x} AS x FROM parcels))"""


BOX_STATS_SQL = union_all([_box_sql(c) for c in MAIN_COLUMNS])

CATEGORY_COUNTS_SQL = """
SELECT fips, count(*) AS n FROM parcels WHERE fips IS NOT NULL AND NOT isnan(fips) GROUP BY fips
"""

TARGET_MEAN_BY_CATEGORY_SQL = """
SELECT bedroomcnt, n, mean, std, mean - 1.96 * std / sqrt(n) AS ci_low, mean + 1.96 * std / sqrt(n) AS ci_high
FROM (SELECT bedroomcnt + 0.0 AS bedroomcnt, count(*) AS n, avg(taxvaluedollarcnt) AS mean,
             stddev_samp(taxvaluedollarcnt) AS std
      FROM parcels
      WHERE bedroomcnt IS NOT NULL AND NOT isnan(bedroomcnt)
        AND taxvaluedollarcnt IS NOT NULL AND NOT isnan(taxvaluedollarcnt)
      GROUP BY 1)
"""


def _bin_expr(v: str, lo: str, hi: str) -> str:
    e = "(" + lo + " + {i} * (" + hi + " - " + lo + ") / 10)"
    return "CAST(1 + " + " + ".join(f"CAST({v} >= {e.format(i=i)} AS INTEGER)" for i in range(1, 10)) + " AS INTEGER)"


SCATTER_SUMMARY_SQL = f"""
WITH rows AS (
  SELECT calculatedfinishedsquarefeet AS x, taxvaluedollarcnt AS y FROM parcels
  WHERE calculatedfinishedsquarefeet IS NOT NULL AND NOT isnan(calculatedfinishedsquarefeet)
    AND taxvaluedollarcnt IS NOT NULL AND NOT isnan(taxvaluedollarcnt)),
st AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xl,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xh,
         CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS yl,
         CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS yh,
         avg(x) AS xm, avg(y) AS ym FROM rows)
SELECT {_bin_expr('x', 'xl', 'xh')} AS x_bin, {_bin_expr('y', 'yl', 'yh')} AS y_bin,
       count(*) AS count, any_value(xm) AS x_mean, any_value(ym) AS y_mean
FROM rows CROSS JOIN st GROUP BY 1, 2
"""


def _spearman_sql(a: str, b: str) -> str:
    return f"""
SELECT {quote(a)} AS col_a, {quote(b)} AS col_b, count(*) AS n,
  CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS rho
FROM (SELECT rank() OVER (ORDER BY a) + (count(*) OVER (PARTITION BY a) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY b) + (count(*) OVER (PARTITION BY b) - 1) / 2.0 AS rb
      FROM (SELECT {present(a)} AS a, {present(b)} AS b FROM parcels)
      WHERE a IS NOT NULL AND b IS NOT NULL)"""


SPEARMAN_MATRIX_SQL = union_all([
    _spearman_sql(a, b) for i, a in enumerate(SPEARMAN_COLUMNS) for b in SPEARMAN_COLUMNS[i + 1:]
])


def _univariate_sql(c: str, text: bool) -> str:
    if text:
        return (f"SELECT {quote(c)} AS \"column\", 'categorical' AS role, {c} AS item, "
                f"CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper, count(*) AS count "
                f"FROM parcels WHERE {c} IS NOT NULL GROUP BY {c}")
    x = present(c)
    is_cat = f"((SELECT count(DISTINCT {x}) FROM parcels) < 10)"
    cat = (f"SELECT {quote(c)} AS \"column\", 'categorical' AS role, CAST(x AS VARCHAR) AS item, "
           f"CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper, count(*) AS count "
           f"FROM (SELECT {x} AS x FROM parcels) WHERE x IS NOT NULL AND {is_cat} GROUP BY x")
    num = (f"SELECT \"column\", 'numeric' AS role, CAST(bin AS VARCHAR) AS item, lower, upper, count "
           f"FROM ({_hist_sql(c)}) WHERE NOT {is_cat}")
    return union_all([cat, num])


UNIVARIATE_PROFILE_SQL = union_all([
    _univariate_sql(c, c == "propertycountylandusecode") for c in PROFILE_COLUMNS
])
