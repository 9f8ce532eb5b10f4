"""Ratio helpers with explicit NULL semantics (ANSI mode raises on plain division by zero)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pct(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den``; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_c(num) * F.lit(100.0), _c(den))


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den))


def safe_divide(num: Column | str, den: Column | str, default: float = 0.0) -> Column:
    """``num / den``, or ``default`` when the divisor is 0 or NULL.

    A NULL numerator over a valid divisor stays NULL, which is why this is not
    ``coalesce(try_divide(...), default)``.
    """
    d = _c(den)
    return F.when(d.isNull() | (d == 0), F.lit(default)).otherwise(F.try_divide(_c(num).cast("double"), d))


def finite(col: Column | str) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    c = _c(col).cast("double")
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def zero_if_null(col: Column | str) -> Column:
    return F.coalesce(_c(col), F.lit(0.0))
