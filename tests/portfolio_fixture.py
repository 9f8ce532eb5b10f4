"""A small hand-worked portfolio (invented for the tests) with its expected results worked out by hand."""

import datetime as dt
import json

from creditscope.plans.book import RawFrames

D = dt.date
LOADED = dt.datetime(2025, 12, 1, 0, 0, 0)

CUSTOMERS = [("U1", "2", 40.0), ("U2", "4.2", None), ("U3", "5", 30.0), ("U4", "missing_score", 20.0),
             ("U5", "3", 10.0)]

# loan, user, disbursed, month, status, funded, balance, rate, charge_off, cogs
SNAPSHOTS = [
    ("L1", "U1", D(2025, 1, 15), D(2025, 1, 31), "Current", None, 1000.0, 0.2, None, 10.0),
    ("L1", "U1", D(2025, 1, 15), D(2025, 2, 28), "Current", 1000.0, 500.0, 0.2, None, 10.0),
    ("L1", "U1", D(2025, 1, 15), D(2025, 3, 31), "Fully Paid", None, 0.0, 0.2, None, None),
    ("L2", "U1", D(2025, 2, 10), D(2025, 2, 28), "Current", 500.0, 500.0, 0.1, None, 5.0),
    ("L2", "U1", D(2025, 2, 10), D(2025, 3, 31), None, None, 500.0, 0.1, None, 5.0),
    ("L3", "U2", D(2025, 1, 20), D(2025, 1, 31), "Current", 800.0, 800.0, 0.3, None, 8.0),
    ("L3", "U2", D(2025, 1, 20), D(2025, 9, 30), "Past due (180<)", None, 0.0, 0.3, 400.0, 8.0),
    ("L4", "U3", D(2025, 3, 5), D(2025, 5, 31), "Past due (30-59)", 400.0, 400.0, 0.4, 0.0, 4.0),
    ("L5", "U4", D(2025, 3, 10), D(2025, 9, 30), "Sold", 200.0, 0.0, 0.0, 200.0, 2.0),
    ("L6", "U9", D(2025, 2, 20), D(2025, 3, 31), "Past due (1-29)", 100.0, 100.0, 0.2, None, 1.0),
    ("L7", "U5", D(2025, 4, 1), D(2025, 4, 30), "Current", 300.0, 300.0, 0.2, None, 3.0),
]

# loan -> instalments (due, payment, principal, interest); L3 quotes its numbers as text.
SCHEDULES = {
    "L1": [("2025-02-15", 550, 500, 50), ("2025-03-15", 550, 500, 50)],
    "L3": [("2025-02-20", "480", "400", "80"), ("2025-03-20", "480", "400", "80")],
    "L4": [("2025-04-05", 480, 400, 80)],
    "L5": [("2025-04-10", 200, 200, 0)],
    "L7": [("2025-05-01", 330, 300, 30)],
}

# id, loan, user, day, amount, principal, interest, fees, penalty, tax_fees, tax_interest, tax_penalty
REPAYMENTS = [
    ("X1", "L1", "U1", D(2025, 2, 15), 550.0, 500.0, 50.0, 0.0, 0.0, 0.0, 8.0, 0.0),
    ("X2", "L1", "U1", D(2025, 3, 15), 560.0, 500.0, 50.0, 10.0, 0.0, 2.0, 8.0, None),
    ("X3", "L3", "U2", D(2025, 2, 25), 520.0, 400.0, 80.0, 20.0, 5.0, 3.0, 11.0, 1.0),
]


def _schedule_text(loan):
    if loan == "L2":
        return None
    if loan == "L6":
        return "[]"
    return json.dumps([{"due_date": d, "payment_due": p, "principal_due": pr, "interest_due": i}
                       for d, p, pr, i in SCHEDULES[loan]])


def raw_frames(spark) -> RawFrames:
    snaps = spark.createDataFrame(
        [(loan, user, dis, month, status, 1000.0, funded, bal, rate, co, cogs, _schedule_text(loan), "6", LOADED)
         for loan, user, dis, month, status, funded, bal, rate, co, cogs in SNAPSHOTS],
        "loan_id string, user_id string, disbursed_date date, limit_month date, delinquency_status string, "
        "requested_amount double, founded_amount double, capital_balance double, "
        "interest_rate double, charge_off double, cogs_total_cost double, original_schedule string, term string, "
        "loaded_at timestamp")
    reps = spark.createDataFrame(
        [(i, loan, user, dt.datetime.combine(day, dt.time(12)), a, p, it, f, pe, tf, ti, tp, LOADED)
         for i, loan, user, day, a, p, it, f, pe, tf, ti, tp in REPAYMENTS],
        "repayment_transaction_id string, loan_id string, user_id string, event_date timestamp, "
        "amount_trans double, principalamount_trans double, interestamount_trans double, "
        "feesamount_trans double, penaltyamount_trans double, taxonfeesamount_trans double, "
        "taxoninterestamount_trans double, taxonpenaltyamount_trans double, loaded_at timestamp")
    borrowers = spark.createDataFrame(
        [(u, "City", "State", "2024-01-0" + str(n + 1), "Organic", band, cost)
         for n, (u, band, cost) in enumerate(CUSTOMERS)],
        "user_id string, city string, state string, acquisition_date string, channel string, "
        "risk_band_production string, acquisition_cost double")
    updates = spark.createDataFrame([], "user_id string, city string, state string, acquisition_date string, "
                                        "channel string, risk_band_production string, acquisition_cost double, "
                                        "updated_at timestamp")
    return RawFrames(snaps, reps, borrowers, updates)
