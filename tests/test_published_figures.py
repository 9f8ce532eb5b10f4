"""The report layer reproduces the portfolio's published figures from its published band aggregates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditscope.functions import rules
from creditscope.functions.arith import pct
from creditscope.operators import reports

# Published per-band aggregates: band, loans, funded, mean rate, revenue, charge-off, CAC, net margin.
BANDS = [
    ("1", 31, 60818.50, 0.054194, 1084.60, 0.00, 4175.25, -4734.70),
    ("2", 536, 676967.90, 0.119813, 44308.00, 1096.00, 38913.34, -15227.39),
    ("3", 2785, 3679062.67, 0.194671, 480328.22, 236395.41, 151489.76, -24254.70),
    ("4.1", 1609, 2053743.49, 0.245134, 339097.52, 420757.40, 71332.23, -231827.32),
    ("4.2", 2221, 2453842.12, 0.285984, 414683.04, 782104.93, 83283.96, -572024.49),
    ("5", 2161, 1621890.22, 0.300602, 287802.25, 558199.34, 56188.02, -443510.16),
    ("missing_score", 48, 63975.26, 0.170417, 8187.99, 0.00, 1523.41, 5195.01),
    (None, 5, 4878.44, 0.344000, 770.65, 0.00, 0.00, 549.35),
]


@pytest.fixture(scope="module")
def risk(spark):
    df = spark.createDataFrame(BANDS, "risk_band string, loan_count long, total_funded double, "
                                      "avg_interest_rate double, total_revenue double, total_charge_off double, "
                                      "total_cac double, total_net_margin double")
    return df.select(rules.risk_segment("risk_band").alias("risk_segment"), "*",
                     pct("total_charge_off", "total_funded").alias("loss_rate"),
                     pct("total_net_margin", "total_funded").alias("net_margin_rate"),
                     (F.col("total_revenue") - F.col("total_charge_off")).alias("total_financial_margin"),
                     (F.col("total_cac") / F.col("loan_count")).alias("avg_cac"))


def test_exclusion_scenario(risk):
    r = reports.exclusion_scenario(risk).first()
    assert round(r.remaining_net_margin) == -38472
    assert round(r.remaining_funded) == 4485703


def test_break_even_increases(risk):
    rows = {r.risk_band: round(100 * r.required_rate_increase, 1) for r in reports.break_even_pricing(risk).collect()}
    assert rows == {"1": 7.8, "2": 2.3, "3": 0.7, "4.1": 14.2, "4.2": 34.2, "5": 41.7}


def test_revenue_to_cac(risk):
    got = {r.risk_band: r.revenue_to_cac for r in reports.band_ltv_cac(risk).collect()}
    want = {"1": 0.26, "2": 1.14, "3": 3.17, "4.1": 4.75, "4.2": 4.98, "5": 5.12, "missing_score": 5.37}
    for band, value in want.items():
        assert round(got[band], 2) == value
    assert got[None] is None


def test_segment_rollup(risk):
    rows = {r.risk_segment: r for r in reports.segment_rollup(risk).collect()}
    assert round(rows[rules.LOW].net_margin_rate, 2) == -2.71
    assert round(rows[rules.HIGH].net_margin_rate, 2) == -17.83
    assert round(rows[rules.LOW].mean_band_net_margin_rate, 2) == -5.02
    assert round(rows[rules.HIGH].mean_band_net_margin_rate, 2) == -17.30
    assert sum(r.funded_share for r in rows.values()) == pytest.approx(100.0)


def test_vintage_delinquency_rates(spark):
    vint = spark.createDataFrame([(dt.date(2025, 1, 1), 2140, 206, 542), (dt.date(2025, 2, 1), 3694, 95, 733),
                                  (dt.date(2025, 3, 1), 3562, 36, 498)],
                                 "vintage_month date, loan_count long, npl_count long, charged_off_count long")
    rows = sorted(reports.vintage_delinquency_rates(vint).collect())
    assert [round(r.npl_rate, 2) for r in rows] == [9.63, 2.57, 1.01]
    assert [round(r.charge_off_rate, 2) for r in rows] == [25.33, 19.84, 13.98]
