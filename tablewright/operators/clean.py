"""Missing values and outliers: sparse columns and rows, imputers, IQR fences.

Fitted quantities (thresholds, means, medians, modes, fences) are computed for
all columns in as few passes as possible and then applied as literals, so the
cleaning step itself is a single filter or projection over the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.missing import is_missing, present_value
from tablewright.operators import ranks
from tablewright.operators.profile import missing_counts


def python_round(x: float) -> int:
    """Nearest integer, halves to even."""
    return int(round(x))


# ---------------------------------------------------------------- sparse data


def sparse_column_threshold(n_rows: int, prop_required: float) -> int:
    """Present values a column needs: p * rows, rounded half to even."""
    return python_round(prop_required * n_rows)


def drop_sparse_columns(df: DataFrame, prop_required: float = 0.5) -> DataFrame:
    """Keep columns with at least round(p * rows) present values."""
    n, miss = missing_counts(df)
    need = sparse_column_threshold(n, prop_required)
    return df.select(*[c for c in df.columns if n - miss[c] >= need])


def drop_sparse_rows(df: DataFrame, prop_required: float = 0.75, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with at least round(p * columns) present values."""
    cols = list(cols or df.columns)
    need = python_round(prop_required * len(cols))
    present = sum((F.when(is_missing(df, c), 0).otherwise(1) for c in cols), F.lit(0))
    return df.where(present >= F.lit(need))


def handle_missing_values(df: DataFrame, prop_required_columns: float = 0.5,
                          prop_required_rows: float = 0.75) -> DataFrame:
    """Drop sparse columns, then rows judged on the surviving columns only."""
    kept = drop_sparse_columns(df, prop_required_columns)
    return drop_sparse_rows(kept, prop_required_rows)


# ---------------------------------------------------------------- imputers


@dataclass(frozen=True)
class FillValues:
    """Fitted fill value per column; ``transform`` replaces missing cells."""

    values: Mapping[str, object]
    as_double: bool = True

    def transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, v in self.values.items():
            col = present_value(df, c)
            if self.as_double:
                col = col.cast("double")
            out[c] = col if v is None else F.coalesce(col, F.lit(v))
        return df.withColumns(out)


def fit_mean(df: DataFrame, cols: Sequence[str]) -> FillValues:
    """Mean of the present values of each column."""
    row = df.agg(*[F.avg(present_value(df, c)).alias(c) for c in cols]).first()
    return FillValues({c: row[c] for c in cols})


def fit_median(df: DataFrame, cols: Sequence[str]) -> FillValues:
    """Exact median of the present values of each column."""
    qs = ranks.exact_quantiles(df, cols, [0.5])
    return FillValues({c: qs[c][0] for c in cols})


def fit_mode(df: DataFrame, cols: Sequence[str]) -> FillValues:
    """Most frequent present value per column; ties go to the smallest value.

    Counts per (column, value) come from a grouped count with map-side
    combining; the top value per column is then a grouped ``max`` over
    (count, -rank of value) packed in a struct, so no column's values are
    ever gathered in one task.
    """
    fills: dict[str, object] = {}
    by_type: dict[str, list[str]] = {}
    for c in cols:
        kind = "string" if isinstance(df.schema[c].dataType, T.StringType) else "double" \
            if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)) else "long"
        by_type.setdefault(kind, []).append(c)
    for kind, group in by_type.items():
        long = df.select(*[present_value(df, c).cast(kind).alias(c) for c in group]) \
            .unpivot([], group, "column", "value").where(F.col("value").isNotNull())
        counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
        # Largest count wins; among equal counts the smallest value wins.
        best = counts.groupBy("column").agg(
            F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("v"))).alias("mode")
        )
        for r in best.collect():
            fills[r["column"]] = r["mode"]
    return FillValues({c: fills.get(c) for c in cols}, as_double=False)


# ---------------------------------------------------------------- fences


@dataclass(frozen=True)
class Fences:
    """Tukey fences per column: (q1, q3, lower, upper)."""

    bounds: Mapping[str, tuple[float | None, float | None, float | None, float | None]] = field(default_factory=dict)

    def inside(self, df: DataFrame, cols: Sequence[str] | None = None):
        """Condition: every value present and strictly inside its fences."""
        conds = []
        for c in cols or list(self.bounds):
            _, _, lo, hi = self.bounds[c]
            x = present_value(df, c)
            if lo is None:
                conds.append(F.lit(False))
            else:
                conds.append(F.coalesce((x > F.lit(lo)) & (x < F.lit(hi)), F.lit(False)))
        return reduce(lambda a, b: a & b, conds, F.lit(True))

    def transform(self, df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
        return df.where(self.inside(df, cols))


def fit_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> Fences:
    """Tukey fences q1 - k*iqr and q3 + k*iqr per column, from exact quartiles."""
    qs = ranks.exact_quantiles(df, cols, [0.25, 0.75])
    out = {}
    for c in cols:
        q1, q3 = qs[c]
        if q1 is None:
            out[c] = (None, None, None, None)
        else:
            iqr = q3 - q1
            out[c] = (q1, q3, q1 - k * iqr, q3 + k * iqr)
    return Fences(out)


def iqr_fences_table(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Fences of every column as a table (column, q1, q3, lower, upper)."""
    f = fit_fences(df, cols, k)
    return df.sparkSession.createDataFrame(
        [(c, *f.bounds[c]) for c in cols],
        "column string, q1 double, q3 double, lower double, upper double",
    )


def remove_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> tuple[DataFrame, Fences]:
    """Fit every column's fences on all rows first, then keep rows inside all.

    Missing values drop the row, and a zero IQR leaves no row inside.
    """
    fences = fit_fences(df, cols, k)
    return fences.transform(df, cols), fences


def continuous_columns(
    df: DataFrame,
    min_distinct: int = 10,
    min_present: float = 0.5,
    exclude: Sequence[str] = (),
    id_pattern: str = "id",
) -> list[str]:
    """Numeric columns worth fencing: no 'id' in the name, mostly present,
    at least ``min_distinct`` distinct values, not excluded by name."""
    from tablewright.functions.missing import numeric_columns
    from tablewright.operators.profile import distinct_at_least

    cands = [c for c in numeric_columns(df) if id_pattern not in c and c not in exclude]
    if not cands:
        return []
    n, miss = missing_counts(df, cands)
    present = [c for c in cands if n and (n - miss[c]) >= min_present * n]
    enough = distinct_at_least(df, present, min_distinct)
    return [c for c in present if enough[c]]


def upper_outlier_distances(df: DataFrame, cols: Sequence[str], k: float = 1.5,
                            keys: Sequence[str] = ()) -> tuple[DataFrame, Fences]:
    """``<col>_outliers_upper`` = max(x - upper fence, 0); null when x is missing."""
    fences = fit_fences(df, cols, k)
    outs = []
    for c in cols:
        upper = fences.bounds[c][3]
        x = present_value(df, c)
        dist = F.greatest(x - F.lit(upper), F.lit(0.0)) if upper is not None else F.lit(None).cast("double")
        outs.append(F.when(x.isNotNull(), dist).alias(f"{c}_outliers_upper"))
    return df.select(*keys, *outs), fences
