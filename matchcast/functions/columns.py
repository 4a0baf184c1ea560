"""Generic column expressions used across the plans.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NULL for NaN, the value otherwise (NULL stays NULL)."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def int_text(c: str | Column) -> Column:
    """Integer value of text that, once spaces are trimmed, is an optional sign
    followed by ASCII digits; NULL for anything else, including overflow."""
    t = F.trim(col_(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def digits_part(c: str | Column) -> Column:
    """Integer of a trimmed, non-empty run of ASCII digits; NULL otherwise."""
    t = F.trim(col_(c))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


def flag(cond: Column) -> Column:
    """1 if the condition holds, 0 if it does not, NULL if it is unknown."""
    return cond.cast("int")
