"""Column profiles: types, missing values, distinct values, frequencies, summaries.

Statistics over many columns are fitted in one aggregate pass whenever the
statistic allows it (counts, means, deviations, sketches).  Distinct values
and frequencies unpivot the columns into (column, value) rows so that the
grouping shuffle is spread over all values instead of one task per column.
Results sized by column count are assembled on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.missing import is_missing, numeric_columns, present_value, text_columns
from tablewright.operators import ranks


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def missing_counts(df: DataFrame, cols: Sequence[str] | None = None) -> tuple[int, dict[str, int]]:
    """Row count and missing-cell count per column, in one pass."""
    cols = list(cols or df.columns)
    row = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)],
    ).first()
    return row["_n"], {c: row[f"m{i}"] for i, c in enumerate(cols)}


def column_info(df: DataFrame, counted: tuple[int, dict[str, int]] | None = None) -> DataFrame:
    """One row per column: name, Spark SQL type, present values, table rows.

    ``counted`` reuses the result of ``missing_counts`` when already taken.
    """
    n, miss = counted or missing_counts(df)
    rows = [(f.name, f.dataType.simpleString(), n - miss[f.name], n) for f in df.schema.fields]
    return _spark(df).createDataFrame(
        rows, "column string, data_type string, non_missing bigint, n_rows bigint"
    )


def nulls_by_col(df: DataFrame, counted: tuple[int, dict[str, int]] | None = None) -> DataFrame:
    """Missing cells per column and their share of the rows (0-100)."""
    n, miss = counted or missing_counts(df)
    rows = [(c, miss[c], (100.0 * miss[c] / n) if n else None) for c in df.columns]
    return _spark(df).createDataFrame(
        rows, "column string, num_rows_missing bigint, percent_rows_missing double"
    )


def nulls_by_row(df: DataFrame, keys: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """Missing cells of every row, with ``keys`` carried to identify it."""
    cols = list(cols or df.columns)
    count = sum((is_missing(df, c).cast("int") for c in cols), F.lit(0))
    return df.select(
        *keys,
        count.alias("num_cols_missing"),
        (count * F.lit(100.0) / F.lit(len(cols))).alias("percent_cols_missing"),
    )


def _type_groups(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Columns grouped by the type their values are compared in."""
    groups: dict[str, list[str]] = {}
    for c in cols:
        t = df.schema[c].dataType
        if isinstance(t, (T.FloatType, T.DoubleType, T.DecimalType)):
            kind = "double"
        elif isinstance(t, (T.NumericType, T.BooleanType)):
            kind = "long"
        else:
            kind = "string"
        groups.setdefault(kind, []).append(c)
    return groups


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct present values per column (0 when none).

    Columns are unpivoted per value type into (column, value) rows and
    de-duplicated with a combining shuffle.  Each type group reads only its
    own columns, so splitting by type costs no extra input.
    """
    cols = list(cols or df.columns)
    parts = []
    for kind, group in _type_groups(df, cols).items():
        wide = df.select(*[present_value(df, c).cast(kind).alias(c) for c in group])
        long = wide.unpivot([], group, "column", "value").where(F.col("value").isNotNull())
        parts.append(long.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct")))
    per = parts[0]
    for q in parts[1:]:
        per = per.unionByName(q)
    names = _spark(df).createDataFrame([(i, c) for i, c in enumerate(cols)], "_i int, column string")
    return (
        names.join(per, "column", "left")
        .select("column", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"), "_i")
        .orderBy("_i").drop("_i")
    )


def approx_distinct_counts(df: DataFrame, cols: Sequence[str] | None = None, rsd: float = 0.01) -> list[tuple[str, float]]:
    """HyperLogLog estimates of distinct present values for every column.

    Each present cell is reduced to a 64-bit hash of its typed value (with
    -0.0 folded into 0.0), the columns are unpivoted, and one sketch per
    column is merged across partitions.  One pass, and one sketch per column
    and partition, whatever the number of columns.
    """
    cols = list(cols or df.columns)
    hashed = df.select(*[F.when(~is_missing(df, c), F.xxhash64(present_value(df, c))).alias(c) for c in cols])
    long = hashed.unpivot([], cols, "column", "h").where(F.col("h").isNotNull())
    got = {r["column"]: r["n"] for r in long.groupBy("column").agg(
        F.approx_count_distinct("h", rsd).alias("n")).collect()}
    return [(c, float(got.get(c, 0))) for c in cols]


def distinct_at_least(df: DataFrame, cols: Sequence[str], threshold: int, margin: int = 10) -> dict[str, bool]:
    """Whether each column has at least ``threshold`` distinct present values.

    A sketch pass estimates every column; only columns whose estimate is
    below ``margin`` times the threshold (so low-cardinality ones, cheap to
    count) are counted exactly.  High-cardinality columns are thus decided
    without shuffling their values.
    """
    cols = list(cols)
    if not cols:
        return {}
    est = dict(approx_distinct_counts(df, cols, rsd=0.05))
    unsure = [c for c in cols if est[c] < threshold * margin]
    exact = {r["column"]: r["n_distinct"] for r in distinct_counts(df, unsure).collect()} if unsure else {}
    return {c: (exact[c] >= threshold if c in exact else True) for c in cols}


def classify_columns(df: DataFrame, threshold: int = 10) -> DataFrame:
    """Role per column: text, or fewer than ``threshold`` distinct values, is categorical."""
    text = set(text_columns(df))
    counts = distinct_counts(df)
    role = F.when(F.col("column").isin(list(text)) | (F.col("n_distinct") < threshold), "categorical").otherwise("numeric") \
        if text else F.when(F.col("n_distinct") < threshold, "categorical").otherwise("numeric")
    return counts.select("column", "n_distinct", role.alias("role"))


def value_frequencies(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows per (column, value) of text columns, ranked most frequent first.

    Ties rank by value in code-point order.  Ranks come from the distributed
    prefix sums, so a column with very many values is still spread over tasks.
    """
    cols = list(cols or text_columns(df))
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "column", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    ranked = ranks.prefix_sums(counts, ["column"], [("n", False), ("value", True)], None, "_before")
    return ranked.select("column", "value", "n", (F.col("_before") + 1).cast("int").alias("rank"))


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles, max per numeric column.

    Moments come from one grouped aggregate over the unpivoted columns (only
    partial aggregates are shuffled); quartiles from the exact bracket search.
    """
    cols = list(cols or numeric_columns(df))
    mom = {r["column"]: r for r in ranks.long_numeric(df, cols).groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max")).collect()}
    qs = ranks.exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    rows = []
    for c in cols:
        m = mom.get(c)
        if m is None:
            rows.append((c, 0, None, None, None, None, None, None, None))
        else:
            std = m["std"] if m["n"] >= 2 else None
            rows.append((c, m["n"], m["mean"], std, m["min"], *qs[c], m["max"]))
    return _spark(df).createDataFrame(
        rows,
        "column string, count bigint, mean double, std double, min double, q25 double, "
        "q50 double, q75 double, max double",
    )


def quantile_table(df: DataFrame, cols: Sequence[str] | None = None,
                   probs: Sequence[float] = (0.25, 0.5, 0.75), approx: bool = False) -> DataFrame:
    """Quantiles of each numeric column as a table, exact unless ``approx``."""
    cols = list(cols or numeric_columns(df))
    qs = ranks.approx_quantiles(df, cols, probs) if approx else ranks.exact_quantiles(df, cols, probs)
    names = [f"q{int(round(p * 100))}" for p in probs]
    schema = "column string, " + ", ".join(f"{n} double" for n in names)
    return _spark(df).createDataFrame([(c, *qs[c]) for c in cols], schema)
