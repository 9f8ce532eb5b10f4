"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at both ends of free-text fields: space, tab, newline, carriage return.
BLANKS = " \t\n\r"
_EDGE_BLANKS = r"^[ \t\n\r]+|[ \t\n\r]+$"


def strip_blanks(col: Column | str) -> Column:
    """Trim spaces, tabs and newlines at both ends; NULL stays NULL.

    Spark's ``trim`` only removes spaces, so a regular expression is used.
    """
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_BLANKS, "")


def id_text(col: Column | str) -> Column:
    """Render a numeric or text id as decimal text."""
    return (F.col(col) if isinstance(col, str) else col).cast("string")


def whole_number(col: Column | str) -> Column:
    """Text trimmed of blanks as a bigint when it is all digits, else NULL (``6.0`` gives NULL)."""
    t = strip_blanks(col)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))
