"""Schedules read strictly, and payments matched to instalments as a plain Python allocation does it."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from creditscope.operators import instalments, rollforward, schedules

DAY = dt.date(2025, 1, 1)
AS_OF = dt.date(2025, 6, 30)


def test_only_objects_and_numbers_are_read(spark):
    """Made-up schedules with elements and amounts that only look right."""
    item = {"due_date": "2025-01-31", "payment_due": "1.5", "principal_due": 1, "interest_due": "2e0"}
    texts = [json.dumps([item, json.dumps(item), 7, None]), json.dumps([{**item, "payment_due": "NaN", "principal_due": "1.5d", "interest_due": "x"}]),
             json.dumps([item]), "[ {\"due_date\": \"a \\\\ {\"} ]"]
    rows = spark.createDataFrame([(str(k), DAY, t) for k, t in enumerate(texts)], "loan_id string, limit_month date, original_schedule string")
    found = [tuple(r)[:5] for r in schedules.flatten_schedules(rows).orderBy("loan_id", "installment_number").collect()]
    due, nothing = dt.date(2025, 1, 31), (None,) * 4
    assert found == [("0", *nothing)] * 3 + [("0", due, 1.5, 1.0, 2.0), ("1", due, None, None, None), ("2", due, 1.5, 1.0, 2.0), ("3", *nothing)]
    assert {r.loan_id: r.reason for r in schedules.schedule_problems(rows).collect()} == {"0": "bad_item", "1": "bad_item", "3": "bad_item"}


def invented_loans(seed):
    """Made-up loans with overpayments, reversed payments, undated and empty instalments, and several payers."""
    rng = random.Random(seed)
    due, paid = [], []
    for loan in map(str, range(60)):
        for k in range(rng.randint(0, 6)):
            day = DAY + dt.timedelta(30 * rng.randint(0, 5)) if rng.random() < 0.9 else None
            due.append((loan, k + 1, day, rng.choice([None, -5.0, 0.0, 10.0, 33.33, 50.01])))
        for _ in range(rng.randint(0, 8)):
            paid.append((loan, rng.choice("xy"), DAY + dt.timedelta(rng.randint(0, 240)), rng.choice([None, 10.0, 16.67, 33.33, 60.0, -10.0])))
    return due, paid


def plain(due, paid, as_of):
    """Settle instalment by instalment, day by day."""
    found = {}
    for loan in {d[0] for d in due}:
        days = {}
        for _, _, day, amount in (p for p in paid if p[0] == loan and p[2] <= as_of):
            days[day] = days.get(day, 0) + round(100 * (amount or 0))
        left, before = max(sum(days.values()), 0), 0
        for _, k, day, amount in sorted((d for d in due if d[0] == loan), key=lambda d: (d[2] is None, d[2] or DAY, d[1])):
            asked = max(round(100 * (amount or 0)), 0)
            got, before = min(asked, left), before + asked
            left -= got
            total, settled = 0, None
            for when in sorted(days):
                total += days[when]
                if total >= before and asked and got == asked:
                    settled = when
                    break
            late = bool(day and got < asked and day < as_of)
            days_late = (as_of - day).days if late else (settled - day).days if settled and day else None
            found[loan, k] = (day, asked / 100, got / 100, (asked - got) / 100, settled, late, days_late)
    return found


def tables(spark, due, paid):
    return (spark.createDataFrame(due, "loan_id string, installment_number long, expected_due_date date, expected_principal double"),
            spark.createDataFrame(paid, "loan_id string, user_id string, repayment_date date, paid_principal double"))


def test_payments_settle_instalments_as_a_plain_allocation_does(spark):
    due, paid = invented_loans(1)
    rows = instalments.instalment_payments(*tables(spark, due, paid), AS_OF).collect()
    assert {(r.loan_id, r.installment_number): tuple(r)[2:] for r in rows} == plain(due, paid, AS_OF) and len(rows) == len(due)


def test_reconciliation_equals_the_payments_of_each_date(spark):
    due, paid = invented_loans(2)
    months = [dt.date(2025, m, 28) for m in range(1, 9)]
    snapshots = spark.createDataFrame([(str(k), "u", m, "current") for k in range(60) for m in months],
                                      "loan_id string, user_id string, limit_month date, delinquency_status string")
    rows = instalments.delinquency_reconciliation(snapshots, *tables(spark, due, paid)).collect()
    assert len(rows) == 60 * len(months)
    for month in months:
        known = plain(due, paid, month)
        for r in (r for r in rows if r.limit_month == month):
            own = [v for (loan, _), v in known.items() if loan == r.loan_id]
            days = max([(month - v[0]).days for v in own if v[5]], default=0)
            assert r.days_past_due == (days if own else None)
            assert (r.computed_status == "Fully Paid") == (bool(own) and all(v[3] == 0 for v in own))
            assert r.status_agrees == (None if not own else r.computed_status == "Current")


def test_a_loss_triangle_worked_by_hand(spark):
    """Vintages of January (funded 100) and March (funded 200), seen until April."""
    d = dt.date
    rows = [("1", d(2025, 1, 5), d(2025, 1, 31), 100.0, 0.0, 1), ("1", d(2025, 1, 5), d(2025, 2, 28), 100.0, 10.0, 2),
            ("1", d(2025, 1, 5), d(2025, 4, 30), 100.0, 20.0, 3), ("2", d(2025, 3, 5), d(2025, 3, 31), 200.0, 0.0, 1),
            ("2", d(2025, 3, 5), d(2025, 4, 30), 200.0, 5.0, 2)]
    table = spark.createDataFrame(rows, "loan_id string, disbursed_date date, limit_month date, funded_amount double, charge_off double, snapshot_number long")
    found = rollforward.vintage_loss_forecast(table.withColumn("user_id", F.lit("u"))).orderBy("vintage_month").collect()
    assert [(r.observed_months, r.observed_charge_off, r.forecast_charge_off, r.forecast_loss_rate) for r in found] == [
        (3, 30.0, 30.0, 30.0), (1, 5.0, 45.0, 22.5)]


def test_balance_differences_of_loans_add_up(spark, odd_dir):
    from creditscope.plans.book import LoanBook
    book = LoanBook(spark, odd_dir)
    flows = rollforward.loan_flows(book.snapshots_without_schedules, book.staged_repayments).cache()
    months = rollforward.balance_rollforward(flows, book.snapshots_without_schedules).collect()
    sums = {r.month: r.total for r in flows.groupBy("month").agg((F.sum("unexplained") / 100).alias("total")).collect()}
    assert all(abs(r.unexplained - sums.get(r.month, 0)) < 1e-6 for r in months) and set(sums) <= {r.month for r in months}
    assert all(a.closing_balance == b.opening_balance for a, b in zip(months, months[1:]))
