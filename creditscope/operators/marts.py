"""Portfolio marts: performance per origination month and per risk segment and band.

Both are one ``groupBy`` over the loan ledger.  Sums and counts aggregate
partially before the shuffle; the two exact distinct counts are planned by
Catalyst as an Expand with a two-level aggregation, which stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditscope.functions import rules
from creditscope.functions.arith import pct

VINTAGE_COLUMNS = [
    "vintage_month", "loan_count", "customer_count", "total_funded", "total_requested", "avg_loan_amount",
    "avg_interest_rate", "total_expected_interest", "total_expected_principal", "total_interest_paid",
    "total_principal_paid", "total_fees_paid", "total_penalties_paid", "total_collected", "total_revenue",
    "interest_collection_rate", "principal_collection_rate", "expected_yield_rate", "actual_yield_rate",
    "total_cogs", "total_charge_off", "loss_rate", "total_cac", "avg_cac", "total_financial_margin",
    "total_contribution_margin", "total_net_margin", "net_margin_rate", "npl_count", "charged_off_count",
    "fully_paid_count", "open_default_count", "current_count",
]

RISK_COLUMNS = [
    "risk_segment", "risk_band", "loan_count", "customer_count", "total_funded", "avg_loan_amount",
    "avg_interest_rate", "total_expected_interest", "expected_yield_rate", "total_interest_paid",
    "actual_yield_rate", "interest_collection_rate", "yield_gap", "total_charge_off", "loss_rate", "total_cogs",
    "total_cac", "avg_cac", "total_revenue", "revenue_rate", "total_financial_margin",
    "total_contribution_margin", "total_net_margin", "net_margin_rate", "npl_count", "npl_rate_count",
    "charged_off_count", "charged_off_rate",
]


def vintage_performance(enriched: DataFrame) -> DataFrame:
    """32 measures per ``vintage_month``; rates are ratios of sums, averages skip NULLs."""
    agg = enriched.groupBy("vintage_month").agg(
        F.countDistinct("loan_id").alias("loan_count"),
        F.countDistinct("user_id").alias("customer_count"),
        F.sum("funded_amount").alias("total_funded"),
        F.sum("requested_amount").alias("total_requested"),
        F.avg("funded_amount").alias("avg_loan_amount"),
        F.avg("interest_rate").alias("avg_interest_rate"),
        F.sum("expected_interest").alias("total_expected_interest"),
        F.sum("expected_principal").alias("total_expected_principal"),
        F.sum("paid_interest").alias("total_interest_paid"),
        F.sum("paid_principal").alias("total_principal_paid"),
        F.sum("paid_fees").alias("total_fees_paid"),
        F.sum("paid_penalties").alias("total_penalties_paid"),
        F.sum("total_collected").alias("total_collected"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_cogs").alias("total_cogs"),
        F.sum("total_charge_off").alias("total_charge_off"),
        F.sum("cac_amount").alias("total_cac"),
        F.avg("cac_amount").alias("avg_cac"),
        F.sum("financial_margin").alias("total_financial_margin"),
        F.sum("contribution_margin").alias("total_contribution_margin"),
        F.sum("net_margin").alias("total_net_margin"),
        F.count_if(F.col("is_npl")).alias("npl_count"),
        F.count_if(F.col("is_charged_off")).alias("charged_off_count"),
        F.count_if(F.col("final_status") == "Fully Paid").alias("fully_paid_count"),
        F.count_if(F.col("final_status") == rules.OPEN_DEFAULT).alias("open_default_count"),
        F.count_if(F.col("final_status") == "Current").alias("current_count"),
    )
    return (agg.withColumns({
        "interest_collection_rate": pct("total_interest_paid", "total_expected_interest"),
        "principal_collection_rate": pct("total_principal_paid", "total_expected_principal"),
        "expected_yield_rate": pct("total_expected_interest", "total_funded"),
        "actual_yield_rate": pct("total_interest_paid", "total_funded"),
        "loss_rate": pct("total_charge_off", "total_funded"),
        "net_margin_rate": pct("total_net_margin", "total_funded"),
    }).select(*VINTAGE_COLUMNS))


def risk_segment_performance(enriched: DataFrame) -> DataFrame:
    """26 measures per (risk_segment, risk_band), a NULL band being its own group, in severity order."""
    agg = enriched.groupBy("risk_segment", "risk_band").agg(
        F.countDistinct("loan_id").alias("loan_count"),
        F.countDistinct("user_id").alias("customer_count"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("funded_amount").alias("total_funded"),
        F.avg("funded_amount").alias("avg_loan_amount"),
        F.avg("interest_rate").alias("avg_interest_rate"),
        F.sum("expected_interest").alias("total_expected_interest"),
        F.sum("paid_interest").alias("total_interest_paid"),
        F.sum("total_charge_off").alias("total_charge_off"),
        F.sum("total_cogs").alias("total_cogs"),
        F.sum("cac_amount").alias("total_cac"),
        F.avg("cac_amount").alias("avg_cac"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("financial_margin").alias("total_financial_margin"),
        F.sum("contribution_margin").alias("total_contribution_margin"),
        F.sum("net_margin").alias("total_net_margin"),
        F.count_if(F.col("is_npl")).alias("npl_count"),
        F.count_if(F.col("is_charged_off")).alias("charged_off_count"),
    )
    expected_yield = pct("total_expected_interest", "total_funded")
    actual_yield = pct("total_interest_paid", "total_funded")
    out = agg.withColumns({
        "expected_yield_rate": expected_yield,
        "actual_yield_rate": actual_yield,
        "interest_collection_rate": pct("total_interest_paid", "total_expected_interest"),
        "yield_gap": expected_yield - actual_yield,
        "loss_rate": pct("total_charge_off", "total_funded"),
        "revenue_rate": pct("total_revenue", "total_funded"),
        "net_margin_rate": pct("total_net_margin", "total_funded"),
        "npl_rate_count": pct("npl_count", "_rows"),
        "charged_off_rate": pct("charged_off_count", "_rows"),
    })
    return order_by_severity(out).select(*RISK_COLUMNS)


def order_by_severity(df: DataFrame, segment_col: str = "risk_segment", band_col: str | None = "risk_band") -> DataFrame:
    """Low, Medium, High, Very High, Unknown, then anything else; bands ascending within a segment."""
    keys = [rules.severity_rank(segment_col), F.col(segment_col)]
    if band_col:
        keys.append(F.col(band_col).asc_nulls_last())
    return df.orderBy(*keys)
