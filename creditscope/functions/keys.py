"""Surrogate row keys (hex MD5), as the downstream consumers expect them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def snapshot_key(loan_id: Column | str, user_id: Column | str, limit_month: Column | str) -> Column:
    """``_unique_id``: MD5 of loan, user and ``yyyy-MM-dd`` month with no separator; NULL parts count as empty."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in (loan_id, user_id)]
    month = F.coalesce(F.date_format(F.col(limit_month) if isinstance(limit_month, str) else limit_month, "yyyy-MM-dd"), F.lit(""))
    return F.md5(F.concat(*parts, month))


def schedule_key(loan_id: Column | str, due_date: Column | str) -> Column:
    """``_schedule_id``: MD5 of ``loan-yyyy-MM-dd``; NULL when either part is NULL."""
    loan = F.col(loan_id) if isinstance(loan_id, str) else loan_id
    due = F.col(due_date) if isinstance(due_date, str) else due_date
    return F.md5(F.concat(loan, F.lit("-"), F.date_format(due, "yyyy-MM-dd")))
