"""Exploration tables: the numbers behind box plots, bar charts, scatter plots
and correlation heat maps, for many columns at once.

Drawing is left to the caller; every function returns a small long-form
DataFrame.  Per-category statistics are grouped aggregates with map-side
combining, so a category that holds most rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.missing import is_present, present_value, text_columns
from tablewright.operators import binning, ranks
from tablewright.operators.profile import distinct_at_least
from tablewright.operators.rank_correlation import rank_correlations

Z95 = 1.96


def box_stats(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values within k*IQR) and flier counts."""
    cols = list(cols)
    qs = ranks.exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(cols):
        q1, _, q3 = qs[c]
        x = present_value(df, c).cast("double")
        if q1 is None:
            aggs += [F.lit(None).cast("double").alias(f"wl{i}"), F.lit(None).cast("double").alias(f"wh{i}"),
                     F.lit(0).cast("long").alias(f"f{i}")]
            continue
        lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        aggs += [
            F.min(F.when(x >= F.lit(lo), x)).alias(f"wl{i}"),
            F.max(F.when(x <= F.lit(hi), x)).alias(f"wh{i}"),
            F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias(f"f{i}"),
        ]
    row = df.agg(*aggs).first()
    rows = [(c, *qs[c], row[f"wl{i}"], row[f"wh{i}"], row[f"f{i}"]) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(
        rows, "column string, q1 double, median double, q3 double, whisker_low double, "
              "whisker_high double, n_fliers bigint")


def category_counts(df: DataFrame, col: str, out: str = "n") -> DataFrame:
    """Rows per present value of ``col``."""
    return df.where(is_present(df, col)).groupBy(col).agg(F.count(F.lit(1)).alias(out))


def target_mean_by_category(df: DataFrame, category: str, target: str) -> DataFrame:
    """Per level: rows, mean and sample deviation of the target, 95% interval.

    The interval is the normal approximation mean +/- 1.96 * std / sqrt(n).
    """
    rows = df.where(is_present(df, category) & is_present(df, target))
    g = rows.groupBy(present_value(df, category).alias(category)).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(target).alias("mean"),
        F.stddev_samp(target).alias("std"),
    )
    half = F.lit(Z95) * F.col("std") / F.sqrt(F.col("n"))
    return g.select(category, "n", "mean", "std",
                    (F.col("mean") - half).alias("ci_low"), (F.col("mean") + half).alias("ci_high"))


def scatter_bins(df: DataFrame, x: str, y: str, bins: int = 10) -> DataFrame:
    """2-D equal-width bin counts of (x, y), non-empty cells, with both means."""
    rows = df.where(is_present(df, x) & is_present(df, y)).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    st = rows.agg(F.min("x").alias("xl"), F.max("x").alias("xh"), F.min("y").alias("yl"),
                  F.max("y").alias("yh"), F.avg("x").alias("xm"), F.avg("y").alias("ym")).first()
    schema = "x_bin int, y_bin int, count bigint, x_mean double, y_mean double"
    if st["xl"] is None:
        return df.sparkSession.createDataFrame([], schema)
    ex = binning.equal_width_edges(st["xl"], st["xh"], bins, "left")
    ey = binning.equal_width_edges(st["yl"], st["yh"], bins, "left")
    cells = rows.groupBy(
        binning.bin_index(F.col("x"), ex, "left").cast("int").alias("x_bin"),
        binning.bin_index(F.col("y"), ey, "left").cast("int").alias("y_bin"),
    ).agg(F.count(F.lit(1)).alias("count"))
    return cells.select("x_bin", "y_bin", "count",
                        F.lit(st["xm"]).alias("x_mean"), F.lit(st["ym"]).alias("y_mean"))


def spearman_matrix(df: DataFrame, cols: Sequence[str], target_rows: int = ranks.TARGET_ROWS) -> DataFrame:
    """Spearman's rho for each pair of columns over the pair's complete rows."""
    got = rank_correlations(df, cols, target_rows)
    out = [(cols[i], cols[j], *found) for (i, j), found in got.items()]
    return df.sparkSession.createDataFrame(out, "col_a string, col_b string, n bigint, rho double")


def column_roles(df: DataFrame, cols: Sequence[str], threshold: int = 10) -> dict[str, str]:
    """Role per column: text or fewer than ``threshold`` distinct values is categorical."""
    text = set(text_columns(df))
    enough = distinct_at_least(df, [c for c in cols if c not in text], threshold)
    return {c: "categorical" if c in text or not enough[c] else "numeric" for c in cols}


def univariate_profile(df: DataFrame, cols: Sequence[str], threshold: int = 10, bins: int = 10) -> DataFrame:
    """Long form: counts per value for categorical columns, histograms for numeric ones."""
    roles = column_roles(df, cols, threshold)
    cat = [c for c in cols if roles[c] == "categorical"]
    num = [c for c in cols if roles[c] == "numeric"]
    spark = df.sparkSession
    schema = "column string, role string, item string, lower double, upper double, count bigint"
    parts = []
    if cat:
        long = df.select(*[F.when(is_present(df, c), present_value(df, c).cast("string")).alias(c) for c in cat]) \
            .unpivot([], cat, "column", "item").where(F.col("item").isNotNull())
        parts.append(long.groupBy("column", "item").agg(F.count(F.lit(1)).alias("count")).select(
            "column", F.lit("categorical").alias("role"), "item",
            F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"), "count"))
    if num:
        h = binning.histograms(df, num, bins, "left")
        parts.append(h.select("column", F.lit("numeric").alias("role"), F.col("bin").cast("string").alias("item"),
                              "lower", "upper", "count"))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bivariate_profile(df: DataFrame, cols: Sequence[str], target: str, threshold: int = 10,
                      bins: int = 10) -> DataFrame:
    """Each feature against the target, long form.

    Categorical features give mean target per level with a 95% interval;
    numeric features give 2-D bin counts with both means.  All categorical
    features share one grouped aggregate and all numeric features share one
    range pass and one grouped count, so the number of jobs does not grow
    with the number of features.
    """
    feats = [c for c in cols if c != target]
    roles = column_roles(df, feats, threshold)
    cat = [c for c in feats if roles[c] == "categorical"]
    num = [c for c in feats if roles[c] == "numeric"]
    y = present_value(df, target).cast("double")
    null_d, null_i, null_s = F.lit(None).cast("double"), F.lit(None).cast("int"), F.lit(None).cast("string")
    parts = []
    if cat:
        recs = F.array(*[F.when(is_present(df, c) & y.isNotNull(), F.struct(
            F.lit(c).alias("feature"), present_value(df, c).cast("string").alias("level"), y.alias("y")))
            for c in cat])
        long = df.select(F.inline(F.filter(recs, lambda r: r.isNotNull())))
        g = long.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("count"), F.avg("y").alias("mean"),
                                                 F.stddev_samp("y").alias("std"))
        half = F.lit(Z95) * F.col("std") / F.sqrt(F.col("count"))
        parts.append(g.select("feature", F.lit("categorical").alias("role"), "level",
                              null_i.alias("x_bin"), null_i.alias("y_bin"), "count", "mean", "std",
                              (F.col("mean") - half).alias("ci_low"), (F.col("mean") + half).alias("ci_high"),
                              null_d.alias("x_mean"), null_d.alias("y_mean")))
    if num:
        names = [f"_x{i}" for i in range(len(num))]
        long = df.select(y.alias("_y"), *[present_value(df, c).cast("double").alias(n) for c, n in zip(num, names)]) \
            .where(F.col("_y").isNotNull()).unpivot(["_y"], names, "_name", "_x").where(F.col("_x").isNotNull())
        stats = long.groupBy("_name").agg(F.min("_x").alias("xl"), F.max("_x").alias("xh"), F.min("_y").alias("yl"),
                                          F.max("_y").alias("yh"), F.avg("_x").alias("xm"), F.avg("_y").alias("ym")).collect()
        ex, ey = [f"ex{k}" for k in range(1, bins)], [f"ey{k}" for k in range(1, bins)]
        edges = [(st["_name"], num[names.index(st["_name"])], st["xm"], st["ym"],
                  *binning.equal_width_edges(st["xl"], st["xh"], bins, "left")[1:-1],
                  *binning.equal_width_edges(st["yl"], st["yh"], bins, "left")[1:-1]) for st in stats]
        if edges:
            table = df.sparkSession.createDataFrame(edges, ", ".join(
                ["_name string, feature string, x_mean double, y_mean double", *[f"{e} double" for e in ex + ey]]))
            x_bin, y_bin = (binning.bin_index(F.col(v), [None, *[F.col(e) for e in inner], None], "left").cast("int")
                            for v, inner in (("_x", ex), ("_y", ey)))
            cells = long.join(F.broadcast(table), "_name") \
                .groupBy("feature", x_bin.alias("x_bin"), y_bin.alias("y_bin"), "x_mean", "y_mean") \
                .agg(F.count(F.lit(1)).alias("count"))
            parts.append(cells.select("feature", F.lit("numeric").alias("role"), null_s.alias("level"),
                                      "x_bin", "y_bin", "count", null_d.alias("mean"), null_d.alias("std"),
                                      null_d.alias("ci_low"), null_d.alias("ci_high"), "x_mean", "y_mean"))
    if not parts:
        return df.sparkSession.createDataFrame(
            [], "feature string, role string, level string, x_bin int, y_bin int, count bigint, mean double, "
                "std double, ci_low double, ci_high double, x_mean double, y_mean double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
