"""Projections, predicates and joins over wide tables.

All joins here are equi-joins.  Small code lookups are broadcast only after
their rows and bytes have been measured; larger sides are shuffle joins.
Fact-to-dimension joins (``fact_join``) rely on adaptive execution to split
the partition of a key holding a large share of the rows, and isolate such
keys themselves when the session has that off.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.missing import is_missing, numeric_columns, present_value
from tablewright.functions.scalars import checked_cast
from tablewright.session import shared_root

# Largest lookup, in rows and in measured bytes, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def check_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise if any name is not a column of ``df``."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"unknown columns: {missing}")


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop named columns; naming an unknown column is an error."""
    check_columns(df, names)
    return df.drop(*names)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Named projection; naming an unknown column is an error."""
    check_columns(df, names)
    return df.select(*names)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; unknown sources and names colliding after the rename
    (ignoring case) are errors."""
    check_columns(df, mapping)
    after = [mapping.get(c, c) for c in df.columns]
    if len({a.lower() for a in after}) != len(after):
        raise ValueError(f"renaming gives colliding names: {after}")
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, types: dict[str, str], invalid: str = "error") -> DataFrame:
    """Cast columns to Spark SQL types (integers truncate; missing values become null).

    A value that does not fit its new type fails the job, or becomes null with
    ``invalid="null"``.
    """
    check_columns(df, types)
    return df.withColumns({c: checked_cast(present_value(df, c), t, invalid) for c, t in types.items()})


def sort_rows(df: DataFrame, by: Sequence[str], keys: Sequence[str] = (), ascending: bool = False) -> DataFrame:
    """Sort by ``by`` (descending by default, nulls last), then by ``keys``
    so the order is total."""
    order = [F.col(c).asc_nulls_last() if ascending else F.col(c).desc_nulls_last() for c in by]
    return df.orderBy(*order, *[F.col(k).asc() for k in keys])


def head_rows(df: DataFrame, keys: Sequence[str], n: int = 5, transpose: bool = False) -> DataFrame:
    """The first ``n`` rows by ``keys``; with ``transpose`` one row per
    (row number, column, value as text)."""
    top = df.orderBy(*keys).limit(n)
    if not transpose:
        return top
    from pyspark.sql import Window

    numbered = top.withColumn("_row", F.row_number().over(Window.orderBy(*keys)))
    cols = [c for c in df.columns]
    long = numbered.select("_row", *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        ["_row"], cols, "column", "value")
    return long.withColumnRenamed("_row", "row")


def drop_id_columns(
    df: DataFrame, pattern: str = "id", keep: Sequence[str] = ()
) -> DataFrame:
    """Drop every column whose name contains ``pattern`` (case-sensitive).

    ``keep`` protects named columns, such as a row key needed later.
    """
    check_columns(df, keep)
    return df.select(*[c for c in df.columns if pattern not in c or c in keep])


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep numeric columns in their original order."""
    return df.select(*numeric_columns(df))


def in_codes(col: str, codes: Sequence) -> Column:
    """``col`` equal to one of ``codes``; a null cell never matches.

    Without a null among the codes this is a plain ``IN`` (pushed to the
    Parquet scan); a null code is matched null-safely.
    """
    c = F.col(col)
    values = [v for v in codes if v is not None]
    cond = c.isin(values) & c.isNotNull() if values else F.lit(False)
    if len(values) < len(codes):
        cond = cond | c.isNull()
    return cond


def keep_codes(df: DataFrame, col: str, codes: Sequence) -> DataFrame:
    """Keep rows whose ``col`` is one of ``codes``; null cells are dropped."""
    return df.where(in_codes(col, codes))


def exclude_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Drop rows whose ``col`` equals one of ``values``; null rows stay."""
    c = F.col(col)
    return df.where(c.isNull() | ~c.isin(list(values)))


def require_present(df: DataFrame, cols: Sequence[str], how: str = "any") -> DataFrame:
    """Keep rows with any (``how='any'``) or all of ``cols`` present."""
    present = [~is_missing(df, c) for c in cols]
    op = (lambda a, b: a | b) if how == "any" else (lambda a, b: a & b)
    return df.where(reduce(op, present))


def drop_all_zero(df: DataFrame, cols: Sequence[str], how: str = "all") -> DataFrame:
    """Drop rows where all (or any) of ``cols`` equal 0; null is not zero."""
    zero = [F.coalesce(F.col(c) == F.lit(0), F.lit(False)) for c in cols]
    op = (lambda a, b: a & b) if how == "all" else (lambda a, b: a | b)
    return df.where(~reduce(op, zero))


def bounded_broadcast(
    dfs: Sequence[DataFrame],
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> list[DataFrame]:
    """Mark each frame for broadcast when its size is proven small.

    One job measures every frame: its row count and an upper estimate of
    its bytes (8 bytes per non-text cell plus the UTF-8 length of every text
    cell).  Frames within both bounds are broadcast; the others are returned
    unchanged and joined by shuffle.
    """
    if not dfs:
        return []
    measures = []
    for i, df in enumerate(dfs):
        text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        fixed = len(df.columns) - len(text)
        width = sum((F.coalesce(F.octet_length(F.col(c)), F.lit(0)) for c in text), F.lit(fixed * 8))
        measures.append(df.select(F.lit(i).alias("i"), F.count(F.lit(1)).alias("n"),
                                  F.coalesce(F.sum(width), F.lit(0)).cast("long").alias("b")))
    sizes = {r["i"]: (r["n"], r["b"]) for r in reduce(DataFrame.unionByName, measures).collect()}
    return [F.broadcast(df) if sizes[i][0] <= max_rows and sizes[i][1] <= max_bytes else df
            for i, df in enumerate(dfs)]


def lookup_enrich(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, str, Sequence[str]]],
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left-join each lookup on its key column and append its value columns.

    Lookup keys must be unique, so no row is repeated or lost; a null or
    unknown code gives null values.  Column order is the input's, then the
    lookups' value columns in the given order.
    """
    sides = bounded_broadcast(
        [lk.select(key, *values) for lk, key, values in lookups], max_rows
    )
    out = df
    appended: list[str] = []
    for side, (_, key, values) in zip(sides, lookups):
        out = out.join(side, on=key, how="left")
        appended.extend(values)
    return out.select(*df.columns, *appended)


def membership_flag(
    df: DataFrame,
    keys: DataFrame,
    key: str,
    flag: str = "unique",
    value: str = "unique",
) -> DataFrame:
    """Add ``flag = value`` for rows whose ``key`` appears in ``keys``, else null.

    The key list is de-duplicated first, so repeats in it add no rows.
    """
    members = keys.select(key).where(F.col(key).isNotNull()).distinct()
    members = members.withColumn(flag, F.lit(value))
    return df.join(members, on=key, how="left").select(*df.columns, flag)


def latest_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` tuple.

    Built as a grouped ``max`` over a struct whose leading fields are the
    order values, so nulls rank below every value and the remaining payload
    fields break ties deterministically.  The aggregation is partial: each
    map task keeps one row per key before the shuffle, so a key that holds a
    large share of the rows costs no more than any other.
    """
    order_names = [f"_o{i}" for i in range(len(order))]
    packed = F.struct(*[o.alias(n) for o, n in zip(order, order_names)],
                      *[F.col(p) for p in payload])
    best = df.groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(key, *[F.col(f"_best.{p}").alias(p) for p in payload])


# A key with more fact rows than this is joined on its own, without a shuffle.
HOT_KEY_ROWS = 2_000_000


def hot_keys(fact: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Keys holding at least ``min_rows`` fact rows (one combining aggregate)."""
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= min_rows).select(key)


def adaptive_skew_join_on(spark) -> bool:
    """Whether the session splits skewed join partitions at run time."""
    def on(name: str, default: str) -> bool:
        return str(spark.conf.get(name, default)).lower() == "true"

    return on("spark.sql.adaptive.enabled", "true") and on("spark.sql.adaptive.skewJoin.enabled", "true")


def fact_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    min_rows: int = HOT_KEY_ROWS,
    isolate: bool | None = None,
) -> DataFrame:
    """Join a large fact table to a dimension with unique keys, safe for hot keys.

    When the session's adaptive execution splits skewed partitions, the
    ordinary shuffle join is used and hot keys are split at run time.
    Otherwise (or with ``isolate=True``) keys holding at least ``min_rows``
    fact rows are found with one combining aggregate and their rows are
    joined to their few dimension rows through a broadcast, so a key holding
    a large share of the table is spread over all map tasks instead of one
    reducer; all other rows take the ordinary shuffle join.  So do all rows if
    the hot keys or their dimension rows are too many to broadcast.  Output
    columns are those of ``fact.join(dim, key, how)``.
    """
    if isolate is None:
        isolate = not adaptive_skew_join_on(fact.sparkSession)
    if not isolate:
        return fact.join(dim, key, how)
    shared_root(fact.sparkSession)
    hot = hot_keys(fact, key, min_rows).checkpoint()
    if hot.isEmpty():
        return fact.join(dim, key, how)
    hot_dim = dim.join(hot, key, "left_semi")
    few_keys, few_rows = bounded_broadcast([hot, hot_dim])
    if few_keys is hot or few_rows is hot_dim:
        return fact.join(dim, key, how)
    hot_part = fact.join(few_keys, key, "left_semi").join(few_rows, key, how)
    cold_part = fact.join(few_keys, key, "left_anti").join(dim.join(few_keys, key, "left_anti"), key, how)
    return hot_part.unionByName(cold_part)
