"""Date expressions used for cohorts, lookbacks and arrival days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def vintage_month(d: Column | str) -> Column:
    """First day of the month of a date: the loan's origination cohort."""
    return F.trunc(_c(d), "month")


def month_label(d: Column | str) -> Column:
    """``yyyy-MM`` label of a date, as used by the customer-level reports."""
    return F.date_format(_c(d), "yyyy-MM")


def iso_date_lenient(text: Column | str) -> Column:
    """Text as an ISO ``yyyy-M-d`` date when it names a real calendar day, else NULL.

    One- or two-digit month and day are accepted; other layouts such as
    ``2024/05/17``, empty text or ``N/A`` give NULL.
    """
    return F.try_to_date(_c(text), "yyyy-M-d")


def iso_date_strict(text: Column | str) -> Column:
    """Text as a ``yyyy-MM-dd`` date (two-digit month and day), else NULL."""
    return F.try_to_date(_c(text), "yyyy-MM-dd")


def months_between_months(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from the month of ``earlier`` to the month of ``later``."""
    a, b = _c(later), _c(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")
