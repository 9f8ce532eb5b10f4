"""The hand-worked portfolio: ledger loans, vintages and behavioural profiles."""

import pytest

from creditscope.operators import behavioural, marts
from creditscope.plans.book import LoanBook
from tests.portfolio_fixture import raw_frames


@pytest.fixture(scope="module")
def book(spark):
    return LoanBook(spark, raw=raw_frames(spark))


def test_snapshot_and_schedule_keys(book):
    first = book.staged_snapshots.filter("loan_id = 'L1' and snapshot_number = 1").first()
    assert first["_unique_id"] == "ab94fb4ba5c56b77165492b6a63838e9"
    assert first["funded_amount"] == 1000.0  # the earliest non-null funded amount, backfilled
    sched = book.loan_schedules.filter("loan_id = 'L1' and installment_number = 1").first()
    assert sched["_schedule_id"] == "bf66389343abf3ad4d95d2f1248ab805"
    l3 = book.loan_schedules.filter("loan_id = 'L3'").collect()
    assert sorted(r["expected_principal"] for r in l3) == [400.0, 400.0]  # numbers quoted as text
    assert book.loan_schedules.filter("loan_id in ('L2', 'L6')").count() == 0


def test_ledger_loans(book):
    rows = {r["loan_id"]: r for r in book.enriched_loans.collect()}
    expected = {  # final status, dpd, last balance, revenue, taxes, expected yield, net margin
        "L1": ("Fully Paid", -1, 500.0, 110.0, 8.0, 10.0, 50.0),
        "L2": ("Current", 0, 500.0, 0.0, 0.0, None, -50.0),
        "L3": ("Charge Off", 180, 800.0, 105.0, 15.0, 20.0, -311.0),
        "L4": ("Open Default", 180, 400.0, 0.0, 0.0, 20.0, -34.0),
        "L5": ("Sold", -2, None, 0.0, 0.0, 0.0, -222.0),
        "L6": ("Past due (1-29)", 1, 100.0, 0.0, 0.0, None, None),
        "L7": ("Current", 0, 300.0, 0.0, 0.0, 10.0, -13.0),
    }
    assert set(rows) == set(expected)
    for loan, (status, dpd, bal, rev, tax, yld, net) in expected.items():
        r = rows[loan]
        got = (r["final_status"], r["dpd_bucket"], r["last_positive_capital_balance"], r["total_revenue"],
               r["paid_taxes"], r["expected_yield_rate"], r["net_margin"])
        assert got == pytest.approx((status, dpd, bal, rev, tax, yld, net)), loan
    assert rows["L6"]["risk_segment"] == "Unknown"
    assert rows["L4"]["is_npl"] is True and rows["L5"]["is_npl"] is False


def test_vintages(book):
    rows = {r["vintage_month"].month: r for r in marts.vintage_performance(book.enriched_loans).collect()}
    expected = {1: (2, 1800, 400, 20, -261, -14.5), 2: (2, 600, 0, 40, -50, -8.3333333),
                3: (2, 600, 200, 25, -256, -42.6666667), 4: (1, 300, 0, 10, -13, -4.3333333)}
    for month, (loans, funded, co, cac, net, rate) in expected.items():
        r = rows[month]
        got = (r["loan_count"], r["total_funded"], r["total_charge_off"], r["avg_cac"], r["total_net_margin"],
               r["net_margin_rate"])
        assert got == pytest.approx((loans, funded, co, cac, net, rate), rel=1e-6), month


def test_profiles(book):
    loans = behavioural.behavioural_loans(book.enriched_loans)
    assert loans.filter("loan_id = 'L7'").count() == 0  # April is outside the first quarter
    net = {r["loan_id"]: r["net_margin"] for r in loans.collect()}
    assert net == pytest.approx({"L1": 50.0, "L2": -50.0, "L3": 89.0, "L4": -434.0, "L5": -222.0, "L6": -51.0})
    rows = {r["user_id"]: r for r in behavioural.customer_profiles(loans).collect()}
    expected = {  # loans, tenure days, worst band, weighted apr, loss rate, net margin, ltv/cac
        "U1": (2, 26, 2.0, 0.1666667, 0.0, 40.0, 2.75),
        "U2": (1, 0, 4.2, 0.3, 0.0, 89.0, 0.0),
        "U3": (1, 0, 5.0, 0.4, 100.0, -434.0, -13.3333333),
        "U4": (1, 0, 0.0, 0.0, 100.0, -222.0, -10.0),
        "U9": (1, 0, 0.0, 0.2, 0.0, -51.0, 0.0),
    }
    assert set(rows) == set(expected)
    for user, exp in expected.items():
        r = rows[user]
        got = (r["loan_count"], r["customer_tenure_days"], r["worst_risk_band"], r["weighted_apr"], r["loss_rate"],
               r["net_margin"], r["ltv_cac_ratio"])
        assert got == pytest.approx(exp, rel=1e-6), user
    assert rows["U9"]["primary_risk_segment"] == "Unknown" and rows["U9"]["channel"] == "Unknown"
