"""Numeric and array helpers that stay NULL- and zero-safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_ratio(a, b, default=None) -> Column:
    """``a / b``; NULL (or ``default``) when ``b`` is 0 or NULL."""
    r = F.try_divide(_c(a).cast("double"), _c(b).cast("double"))
    return r if default is None else F.coalesce(r, F.lit(default).cast("double"))


def percent(a, b, default=0.0) -> Column:
    """``100 * a / b``; ``default`` when ``b`` is 0."""
    return safe_ratio(_c(a) * F.lit(100.0), b, default)


def cents(col) -> Column:
    """Exact cent value of a money amount, for summing without float drift."""
    return F.round(_c(col).cast("decimal(20,4)"), 2).cast("decimal(20,2)")


def money_sum(col) -> Column:
    """Sum of money amounts, exact in cents, returned as double."""
    return F.sum(cents(col)).cast("double")


def has_item(array, value) -> Column:
    """Null-safe membership: a NULL array contains nothing."""
    return F.coalesce(F.array_contains(_c(array), value), F.lit(False))
