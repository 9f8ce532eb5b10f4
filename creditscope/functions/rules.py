"""Credit classification rules as native Column expressions.

Each rule is evaluated branch by branch and the first match wins.  Status
texts are compared exactly (case-sensitive), as delivered after trimming.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Delinquency statuses of a monthly snapshot and their days-past-due codes.
DPD_CODES = {
    "Current": 0,
    "Past due (1-29)": 1,
    "Past due (30-59)": 30,
    "Past due (60-89)": 60,
    "Past due (90-179)": 90,
    "Past due (180<)": 180,
    "Fully Paid": -1,
    "Sold": -2,
}
# Statuses 30 or more days late: resolved to Charge Off / Open Default at loan grain.
DEFAULT_STATUSES = ("Past due (30-59)", "Past due (60-89)", "Past due (90-179)", "Past due (180<)")
# Statuses counted as non-performing on a snapshot.
NPL_STATUSES = ("Past due (90-179)", "Past due (180<)")
# Final loan statuses counted as non-performing.
FINAL_NPL_STATUSES = ("Past due (90-179)", "Past due (180<)", "Charge Off", "Open Default")
CHARGE_OFF = "Charge Off"
OPEN_DEFAULT = "Open Default"

# Risk segments by production band, in severity order.
LOW, MEDIUM, HIGH, VERY_HIGH, UNKNOWN = (
    "Low Risk (1-2)", "Medium Risk (3)", "High Risk (4-4.2)", "Very High Risk (5)", "Unknown")
SEVERITY_ORDER = (LOW, MEDIUM, HIGH, VERY_HIGH, UNKNOWN)

# Band texts with a numeric meaning in customer profiles; any other band counts as 0.
BAND_VALUES = {"1": 1.0, "2": 2.0, "3": 3.0, "4": 4.0, "4.1": 4.1, "4.2": 4.2, "5": 5.0}

# Substrings of a final status that mark a loan as charged off on the behavioural basis
# (matched ignoring case; note that they match Open Default and Sold but not Charge Off).
CHARGE_OFF_KEYWORDS = ("Charged Off", "Default", "Sold", "Write-off", "CO", "written_off")


def risk_segment(band: Column | str) -> Column:
    """Segment of a production risk band read as a number; NaN and non-numbers are Unknown."""
    b = _c(band).try_cast("double")
    num = b.isNotNull() & ~F.isnan(b)
    return (F.when(num & (b <= 2), LOW)
            .when(num & (b <= 3), MEDIUM)
            .when(num & (b <= 4.2), HIGH)
            .when(num & (b > 4.2), VERY_HIGH)
            .otherwise(UNKNOWN))


def severity_rank(segment: Column | str) -> Column:
    """1 for Low through 5 for Unknown; 6 for anything else (including NULL)."""
    s = _c(segment)
    expr = F.when(s == SEVERITY_ORDER[0], 1)
    for i, name in enumerate(SEVERITY_ORDER[1:], start=2):
        expr = expr.when(s == name, i)
    return expr.otherwise(6).cast("int")


def final_loan_status(total_charge_off: Column | str, last_status: Column | str) -> Column:
    """30+ days late becomes Charge Off when a charge-off was booked, Open Default when it is 0."""
    amt, st = _c(total_charge_off), _c(last_status)
    late = st.isin(*DEFAULT_STATUSES)
    return (F.when(late & (amt > 0), F.lit(CHARGE_OFF))
            .when(late & (amt == 0), F.lit(OPEN_DEFAULT))
            .otherwise(st))


def dpd_bucket(status: Column | str) -> Column:
    """Days-past-due code of a snapshot status; unknown text (other case, NULL) gives NULL."""
    st = _c(status)
    expr = None
    for name, code in DPD_CODES.items():
        expr = (F.when(st == name, F.lit(code)) if expr is None else expr.when(st == name, F.lit(code)))
    return expr.cast("bigint")


def final_dpd_bucket(final_status: Column | str) -> Column:
    """``dpd_bucket`` extended with Charge Off and Open Default as 180."""
    st = _c(final_status)
    return F.when(st.isin(CHARGE_OFF, OPEN_DEFAULT), F.lit(180).cast("bigint")).otherwise(dpd_bucket(st))


def is_npl(status: Column | str) -> Column:
    """Snapshot status is 90+ days past due; NULL gives false."""
    return F.coalesce(_c(status).isin(*NPL_STATUSES), F.lit(False))


def final_is_npl(final_status: Column | str) -> Column:
    """Final status is 90+ days past due, charged off or in open default; NULL gives false."""
    return F.coalesce(_c(final_status).isin(*FINAL_NPL_STATUSES), F.lit(False))


def par_bucket(dpd: Column | str) -> Column:
    """Portfolio-at-risk bucket of a DPD code (codes are lower bounds, so 90 lands in PAR 61-90)."""
    d = _c(dpd)
    return (F.when(d.isNull(), "Unknown")
            .when(d < 0, "Performing")
            .when(d == 0, "PAR 0")
            .when(d <= 30, "PAR 1-30")
            .when(d <= 60, "PAR 31-60")
            .when(d <= 90, "PAR 61-90")
            .otherwise("PAR 90+"))


def is_charged_off(total_charge_off: Column | str) -> Column:
    """A booked charge-off above zero, whatever the status."""
    return F.coalesce(_c(total_charge_off) > 0, F.lit(False))


def keyword_pattern(keywords: Sequence[str]) -> str:
    """Case-insensitive alternation of literal keywords."""
    return "(?i)(" + "|".join(re.escape(k) for k in keywords) + ")"


def charged_off_by_keyword(final_status: Column | str,
                           keywords: Sequence[str] = CHARGE_OFF_KEYWORDS) -> Column:
    """1 when the final status contains any keyword (ignoring case), else 0; NULL gives 0."""
    hit = _c(final_status).rlike(keyword_pattern(keywords))
    return F.when(F.coalesce(hit, F.lit(False)), 1).otherwise(0).cast("int")


def band_value(band: Column | str) -> Column:
    """Exact band text as its number; any other text or NULL counts as 0."""
    b = _c(band)
    expr = None
    for text, value in BAND_VALUES.items():
        expr = F.when(b == text, F.lit(value)) if expr is None else expr.when(b == text, F.lit(value))
    return expr.otherwise(F.lit(0.0))
