"""Conditional column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_when(branches: list[tuple[Column, object]], default: object = None) -> Column:
    """Searched CASE: the first true branch wins; null conditions fall through to ``default``."""
    if not branches:
        return F.lit(default)
    cond, value = branches[0]
    expr = F.when(cond, value)
    for cond, value in branches[1:]:
        expr = expr.when(cond, value)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def flag_to_int(c: Column | str, true_value: str = "Y") -> Column:
    """``true_value`` -> 1; anything else, null included -> 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == F.lit(true_value), F.lit(1)).otherwise(F.lit(0)).cast("int")


def fill_null(c: Column | str, default: object) -> Column:
    """COALESCE with a default."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, default if isinstance(default, Column) else F.lit(default))
