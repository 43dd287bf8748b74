"""Missing values: null everywhere, and NaN in floating-point columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the cell is null, or NaN for a floating-point column."""
    c = F.col(name)
    if _is_float(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_present(df: DataFrame, name: str) -> Column:
    """True when the cell holds a value (not null, not NaN)."""
    return ~is_missing(df, name)


def present_value(df: DataFrame, name: str) -> Column:
    """The cell with NaN turned into null (and -0.0 into 0.0 for floats)."""
    c = F.col(name)
    if _is_float(df, name):
        return F.when(~F.isnan(c), c + F.lit(0.0))
    return c


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of BIGINT/INT/DOUBLE/... columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def text_columns(df: DataFrame) -> list[str]:
    """Names of text columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
