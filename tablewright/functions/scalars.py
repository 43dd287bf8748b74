"""Scalar column functions: code labels, ages, blank text, whole-cell recodes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_to_label(col: Column, mapping: Mapping) -> Column:
    """Label from ``mapping`` when the code is a key; else the code as text.

    A null code stays null.
    """
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    lookup = F.create_map(*pairs)
    return F.when(col.isNotNull(), F.coalesce(F.try_element_at(lookup, col), col.cast("string")))


def years_since(col: Column, as_of_year: int) -> Column:
    """``as_of_year - col`` as DOUBLE; null stays null, no clipping."""
    return (F.lit(float(as_of_year)) - col.cast("double"))


def checked_cast(col: Column, to: str, invalid: str = "error") -> Column:
    """``col`` cast to ``to``; nulls stay null.

    Blank text holds no value and becomes null if ``to`` has no counterpart for it.
    Any other value without one fails the job, or becomes null with ``invalid="null"``.
    """
    if invalid not in ("error", "null"):
        raise ValueError(f"invalid must be 'error' or 'null', not {invalid!r}")
    value = col.try_cast(to)
    if invalid == "null":
        return value
    failure = F.raise_error(F.concat(F.lit(f"cannot cast to {to}: "), col.cast("string")))
    return F.when((F.trim(col.cast("string")) != "") & value.isNull(), failure).otherwise(value)


def blank_to_number(col: Column, blank_value: float = 0.0, invalid: str = "error") -> Column:
    """Text to DOUBLE, with blank text (only spaces) becoming ``blank_value``.

    Other text that is no number fails the job, or becomes null with ``invalid="null"``.
    """
    number = F.when(F.trim(col) != "", col)
    return F.when(F.trim(col) == "", F.lit(blank_value)).otherwise(checked_cast(number, "double", invalid))


def recode_values(col: Column, mapping: Mapping[str, int]) -> Column:
    """Whole-cell replacement of text values; other values pass unchanged."""
    out = None
    for k, v in mapping.items():
        cond = col == F.lit(k)
        out = F.when(cond, F.lit(str(v))) if out is None else out.when(cond, F.lit(str(v)))
    return out.otherwise(col) if out is not None else col
