"""Small builders for the cross-check SQL kept beside the jobs (DuckDB dialect)."""

from __future__ import annotations

from collections.abc import Sequence


def present(col: str, numeric: bool = True) -> str:
    """SQL for a present value: NaN becomes NULL, numbers become DOUBLE."""
    if not numeric:
        return col
    return f"CASE WHEN isnan(CAST({col} AS DOUBLE)) THEN NULL ELSE CAST({col} AS DOUBLE) + 0.0 END"


def union_all(parts: Sequence[str]) -> str:
    """Join SQL statements with UNION ALL."""
    return "\nUNION ALL\n".join(parts)


def quote(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"
