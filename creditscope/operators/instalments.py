"""Which instalments are paid, overdue and how late: payments matched to schedules, oldest due first.

Both sides of a loan are running totals in whole cents: what instalments ask for
up to each one, and what was paid up to each day.  An instalment is settled on the
first day whose total reaches its own.  So both totals are laid on one line per loan
and sorted by value, and each instalment reads the day from the row beside it; no
payment is paired with an instalment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditscope.operators.incremental import DEFAULT_AS_OF

PAYMENT_COLUMNS = ["loan_id", "installment_number", "expected_due_date", "scheduled_principal", "paid_principal",
                   "unpaid_principal", "settled_date", "is_overdue", "days_late"]
RECONCILIATION_COLUMNS = ["loan_id", "user_id", "limit_month", "reported_status", "days_past_due", "computed_status", "status_agrees"]

#: Least days past due of each reported status, in descending order.
STATUS_OF_DAYS = {180: "Past due (180<)", 90: "Past due (90-179)", 60: "Past due (60-89)", 30: "Past due (30-59)", 1: "Past due (1-29)"}


def cents(amount: Column | str) -> Column:
    """An amount in whole cents; NULL counts as 0."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.round(F.round(amount, 2) * 100).cast("long"), F.lit(0).cast("long"))


def _scheduled(schedules: DataFrame) -> DataFrame:
    """Instalments with their cents and the running total (``value``) in the order in which they are settled."""
    order = Window.partitionBy("loan_id").orderBy(F.col("expected_due_date").asc_nulls_last(), "installment_number")
    asked = F.greatest(cents("expected_principal"), F.lit(0))
    return (schedules.select("loan_id", "installment_number", "expected_due_date", asked.alias("asked"))
            .withColumn("value", F.sum("asked").over(order.rowsBetween(Window.unboundedPreceding, 0))))


def _paid_by_day(repayments: DataFrame) -> DataFrame:
    """Principal in cents that anyone paid on a loan, per day."""
    return (repayments.filter("repayment_date is not null").groupBy("loan_id", F.col("repayment_date").alias("day"))
            .agg(F.sum(cents("paid_principal")).alias("paid")))


def instalment_payments(schedules: DataFrame, repayments: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per instalment with what payments up to ``as_of`` settled of it, and when.

    Payments settle instalments in order of due date (undated ones last), each in
    full before the next; a surplus stays unused.  ``settled_date`` is the first
    day on which payments covered the instalment and all before it.  ``days_late``
    counts from the due date to that day (negative when early), or to ``as_of``
    for an overdue one.  A scheduled amount that is NULL or negative counts as 0.
    """
    loan = Window.partitionBy("loan_id")
    days = _paid_by_day(repayments.filter(F.col("repayment_date") <= F.lit(as_of)))
    until = loan.orderBy("day")
    days = (days.withColumn("total", F.sum("paid").over(until))
            .withColumn("value", F.max("total").over(until)))          # a reversed payment uncovers nothing that was covered
    both = _scheduled(schedules).withColumn("day", F.lit(None).cast("date")).unionByName(
        days.select("loan_id", "value", "day", "paid"), allowMissingColumns=True)
    # From the highest value down: the last day passed is the first whose total reaches the instalment's.
    down = loan.orderBy(F.desc("value"), F.col("day").desc_nulls_last())
    placed = (both.withColumn("covered", F.last("day", ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("available", F.greatest(F.coalesce(F.sum("paid").over(loan), F.lit(0)), F.lit(0)))
              .filter("installment_number is not null"))
    settled = F.greatest(F.least(F.col("asked"), F.col("available") - F.col("value") + F.col("asked")), F.lit(0))
    unpaid = F.col("asked") - settled
    due = F.col("expected_due_date")
    overdue = (unpaid > 0) & F.coalesce(due < F.lit(as_of), F.lit(False))
    settled_date = F.when((unpaid == 0) & (F.col("asked") > 0), F.col("covered"))
    return placed.select(
        "loan_id", "installment_number", "expected_due_date", (F.col("asked") / 100).alias("scheduled_principal"),
        (settled / 100).alias("paid_principal"), (unpaid / 100).alias("unpaid_principal"), settled_date.alias("settled_date"),
        overdue.alias("is_overdue"),
        F.when(overdue, F.datediff(F.lit(as_of), due)).otherwise(F.datediff(settled_date, due)).alias("days_late"))


def delinquency_reconciliation(snapshots: DataFrame, schedules: DataFrame, repayments: DataFrame) -> DataFrame:
    """Every reported status against the one that schedule and payments imply on the snapshot's date.

    All dates of a loan are answered at once.  Sorted by day, each snapshot takes
    the total paid so far; sorted by value, it takes the first instalment that this
    total doesn't cover, which is the oldest unpaid one.  A loan without
    instalments has NULL in both computed columns.
    """
    asked = snapshots.select("loan_id", "user_id", "limit_month", "delinquency_status", F.col("limit_month").alias("day"))
    events = asked.unionByName(_paid_by_day(repayments), allowMissingColumns=True)
    so_far = Window.partitionBy("loan_id").orderBy("day")              # payments of the snapshot's own day count
    paid = (events.withColumn("value", F.greatest(F.coalesce(F.sum("paid").over(so_far), F.lit(0)), F.lit(0)))
            .filter("limit_month is not null").drop("paid", "day"))
    both = paid.unionByName(_scheduled(schedules), allowMissingColumns=True)
    loan = Window.partitionBy("loan_id")
    down = loan.orderBy(F.desc("value"), F.col("limit_month").desc_nulls_last())
    instalment = F.when(F.col("asked") > 0, F.struct("expected_due_date"))
    placed = (both.withColumn("oldest", F.last(instalment, ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("instalments", F.count("installment_number").over(loan)).filter("limit_month is not null"))
    late = F.greatest(F.coalesce(F.datediff("limit_month", F.col("oldest.expected_due_date")), F.lit(0)), F.lit(0))
    status = F.when(F.col("oldest").isNull(), "Fully Paid")
    for least, name in STATUS_OF_DAYS.items():
        status = status.when(F.col("days_past_due") >= least, name)
    reported = F.lower("delinquency_status")
    return (placed.withColumn("days_past_due", F.when(F.col("instalments") > 0, late))
            .withColumn("computed_status", F.when(F.col("instalments") > 0, status.otherwise("Current")))
            .withColumn("status_agrees", F.when(reported != "sold", reported == F.lower("computed_status")))
            .withColumnRenamed("delinquency_status", "reported_status").select(*RECONCILIATION_COLUMNS))
