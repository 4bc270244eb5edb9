"""Guarded arithmetic: undefined results become NULL instead of errors or infinities.

Each guard references its input as few times as possible.  Catalyst inlines
projected expressions into later filters and projections, so a guard that
repeats its argument several times multiplies the size of every expression
built on top of it (and the time spent analysing and compiling the plan).
``abs(x) < inf`` is a single comparison that is false for NaN (which Spark
orders above every number), for both infinities and, through NULL, for NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def finite(c: Column) -> Column:
    """``c`` when it is a finite number, else NULL (NaN and infinities become NULL)."""
    return F.when(F.abs(c) < F.lit(_INF), c)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass."""
    return F.when(~F.isnan(c), c)


def safe_div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or either side is NULL."""
    return F.when(b != 0, a.cast("double") / b.cast("double"))


def safe_log1p(c: Column) -> Column:
    """ln(1 + c), NULL where undefined (c <= -1)."""
    return F.when(c > -1, F.log1p(c))


def safe_sqrt(c: Column) -> Column:
    """sqrt(c), NULL for negative c."""
    return F.when(c >= 0, F.sqrt(c))


def is_finite(c: Column) -> Column:
    """True when c is non-null and finite, else false (never NULL)."""
    return F.coalesce(F.abs(c) < F.lit(_INF), F.lit(False))
