"""The loan-level ledger: collapse snapshot histories and enrich them.

Plan shape: staged snapshots are hash-partitioned on ``loan_id``; the
collapse, the schedule totals and the repayment totals are all keyed on
``loan_id``, so their joins need no further shuffle of the loan rows.  Only
the customer join re-keys loan rows on ``user_id``: borrowers holding a
large share of the book (a house account) are salted over several tasks,
and adaptive execution picks the join algorithm from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditscope.functions import rules
from creditscope.functions.arith import pct
from creditscope.functions.dates import vintage_month
from creditscope.operators.joins import salted_join
from creditscope.operators.repayments import loan_repayment_totals
from creditscope.operators.staging import CUSTOMER_COLUMNS

COLLAPSE_KEYS = ["loan_id", "user_id", "disbursed_date", "funded_amount", "requested_amount", "interest_rate",
                 "loan_term_months", "last_delinquency_status", "last_positive_capital_balance"]

COLLAPSED_COLUMNS = COLLAPSE_KEYS + ["total_cogs", "total_charge_off", "final_status", "vintage_month",
                                     "dpd_bucket", "is_npl", "is_charged_off"]

ENRICHED_COLUMNS = [
    "loan_id", "user_id", "disbursed_date", "vintage_month", "funded_amount", "requested_amount", "interest_rate",
    "loan_term_months", "city", "state", "acquisition_date", "acquisition_channel", "risk_band", "risk_segment",
    "cac_amount", "expected_principal", "expected_interest", "expected_total_payment", "paid_principal",
    "paid_interest", "paid_fees", "paid_penalties", "paid_taxes", "total_collected", "last_payment_date",
    "count_repayments", "total_revenue", "principal_collection_rate", "interest_collection_rate",
    "expected_yield_rate", "actual_yield_rate", "total_cogs", "total_charge_off", "last_delinquency_status",
    "final_status", "dpd_bucket", "is_npl", "is_charged_off", "last_positive_capital_balance",
    "financial_margin", "contribution_margin", "net_margin",
]


def collapse_snapshots(staged_snapshots: DataFrame) -> DataFrame:
    """Loan grain: one row per distinct loan terms; costs and charge-offs summed over all snapshots.

    A loan re-priced between months yields several rows (see ``split_loans``).
    """
    grouped = (staged_snapshots.groupBy(*COLLAPSE_KEYS)
               .agg(F.sum("cogs_total_cost").alias("total_cogs"),
                    F.sum("charge_off").alias("total_charge_off")))
    final = rules.final_loan_status("total_charge_off", "last_delinquency_status")
    return grouped.select(
        *COLLAPSE_KEYS, "total_cogs", "total_charge_off",
        final.alias("final_status"),
        vintage_month("disbursed_date").alias("vintage_month"),
        rules.final_dpd_bucket(final).alias("dpd_bucket"),
        rules.final_is_npl(final).alias("is_npl"),
        rules.is_charged_off("total_charge_off").alias("is_charged_off"))


def enrich_loans(collapsed: DataFrame, customers: DataFrame, repayment_totals: DataFrame,
                 schedule_totals: DataFrame, hot_users: DataFrame | None = None) -> DataFrame:
    """The 42-column loan record: customer, schedule and payment totals, revenue, rates and margins.

    ``hot_users`` (a small set of user ids, see ``joins.hot_keys``) spreads the
    loans of borrowers holding a large share of the book over several tasks
    of the customer join; without it the join relies on adaptive skew
    handling alone.

    ``customers`` has one row per user (the upserted dimension); loans without
    a customer keep NULL customer columns, segment ``Unknown`` and a NULL net
    margin.  Rates are NULL on a zero or missing divisor; schedule-based rates
    use the totals before zero-filling.
    """
    sched = schedule_totals.select(
        "loan_id",
        F.col("expected_principal_total").alias("_sched_principal"),
        F.col("expected_interest_total").alias("_sched_interest"),
        F.col("expected_total_payment").alias("_sched_payment"))
    paid = loan_repayment_totals(repayment_totals)
    cust = customers.select(*CUSTOMER_COLUMNS)

    by_loan = collapsed.join(sched, "loan_id", "left").join(paid, "loan_id", "left")
    if hot_users is not None:
        loans = salted_join(by_loan, cust, "user_id", hot_users, spread_by="loan_id")
    else:
        loans = by_loan.join(cust, "user_id", "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0.0))

    revenue = z("paid_interest") + z("paid_fees") + z("paid_penalties")
    financial = revenue - F.col("total_charge_off")
    contribution = financial - F.col("total_cogs")
    out = loans.select(
        *[c for c in COLLAPSED_COLUMNS], "city", "state", "acquisition_date", "acquisition_channel", "risk_band",
        "cac_amount", "last_payment_date",
        rules.risk_segment("risk_band").alias("risk_segment"),
        z("_sched_principal").alias("expected_principal"),
        z("_sched_interest").alias("expected_interest"),
        z("_sched_payment").alias("expected_total_payment"),
        *[z(c).alias(c) for c in ("paid_principal", "paid_interest", "paid_fees", "paid_penalties", "paid_taxes",
                                  "total_collected")],
        F.coalesce(F.col("count_repayments"), F.lit(0)).cast("bigint").alias("count_repayments"),
        revenue.alias("total_revenue"),
        pct(z("paid_principal"), "_sched_principal").alias("principal_collection_rate"),
        pct(z("paid_interest"), "_sched_interest").alias("interest_collection_rate"),
        pct("_sched_interest", "funded_amount").alias("expected_yield_rate"),
        pct(z("paid_interest"), "funded_amount").alias("actual_yield_rate"),
        financial.alias("financial_margin"),
        contribution.alias("contribution_margin"),
        (contribution - F.col("cac_amount")).alias("net_margin"),
    )
    return out.select(*ENRICHED_COLUMNS)


def dim_loans(enriched: DataFrame) -> DataFrame:
    """The published loan mart: enriched rows in mart column order (nothing filtered or aggregated)."""
    return enriched.select(*ENRICHED_COLUMNS)


def orphan_loans(collapsed: DataFrame, customers: DataFrame) -> DataFrame:
    """Loans whose borrower has no customer row: largest funded amount, earliest vintage."""
    return (collapsed.join(customers.select("user_id"), "user_id", "left_anti")
            .groupBy("loan_id", "user_id")
            .agg(F.min("vintage_month").alias("vintage_month"), F.max("funded_amount").alias("funded_amount"))
            .select("loan_id", "user_id", "vintage_month", "funded_amount"))


def split_loans(collapsed: DataFrame) -> DataFrame:
    """Loans collapsing into several rows because rate, term or requested amount changed."""
    return (collapsed.groupBy("loan_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct("interest_rate").alias("distinct_rates"),
                 F.countDistinct("loan_term_months").alias("distinct_terms"),
                 F.countDistinct("requested_amount").alias("distinct_requested"))
            .filter(F.col("row_count") > 1))
