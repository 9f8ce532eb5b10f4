"""The behavioural basis: loans restated as the segmentation analysis sees them.

Differences from the ledger basis: charge-offs are inferred from status
keywords (amount = funded minus principal repaid), missing costs are imputed
(COGS 4% of funded, CAC 50), and collection and yield rates are recomputed
from zero-filled parts.  Customer profiles aggregate these loans per user.
The two bases are never mixed.

Customer-level aggregations follow analysis-frame conventions: NULL group keys are left
out of per-group reports and a sum over no values is 0.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditscope.functions import rules
from creditscope.functions.arith import pct
from creditscope.functions.dates import month_label

log = logging.getLogger(__name__)

# The cohorts the segmentation covers by default: the first quarter of 2025.
DEFAULT_VINTAGES = ("2025-01", "2025-02", "2025-03")
DEFAULT_COGS_RATE = 0.04
DEFAULT_CAC = 50.0

REQUIRED_COLUMNS = ["loan_id", "user_id", "funded_amount", "interest_rate", "loan_term_months", "disbursed_date",
                    "risk_band", "risk_segment", "cac_amount", "expected_principal", "expected_interest"]
OPTIONAL_COLUMNS = ["final_status", "dpd_bucket", "last_delinquency_status", "paid_principal", "paid_interest",
                    "paid_fees", "paid_penalties", "total_cogs", "acquisition_channel", "state"]

BEHAVIOURAL_COLUMNS = [
    "loan_id", "user_id", "vintage", "disbursed_date", "funded_amount", "requested_amount", "interest_rate",
    "loan_term_months", "risk_band", "risk_segment", "acquisition_channel", "state", "final_status",
    "charged_off", "has_npl", "expected_interest", "expected_total", "paid_principal", "paid_interest",
    "total_collected", "total_revenue", "interest_collection_rate", "principal_collection_rate",
    "actual_yield_rate", "expected_yield_rate", "yield_gap", "total_cogs", "cac_amount", "charge_off_amount",
    "financial_margin", "contribution_margin", "net_margin", "loss_rate", "revenue_rate", "net_margin_rate",
]

PROFILE_COLUMNS = [
    "user_id", "loan_count", "total_funded", "avg_loan_size", "avg_term", "first_vintage", "customer_tenure_days",
    "worst_risk_band", "avg_risk_band", "primary_risk_segment", "avg_interest_rate", "weighted_apr",
    "total_expected_interest", "total_paid_interest", "total_revenue", "interest_collection_rate",
    "actual_yield_rate", "expected_yield_rate", "yield_gap", "charged_off_loans", "is_charged_off", "has_npl",
    "charge_off_rate", "total_charge_off_amount", "loss_rate", "total_cogs", "total_cac", "financial_margin",
    "contribution_margin", "net_margin", "net_margin_rate", "ltv_cac_ratio", "channel", "state",
    "avg_principal_coll_rate",
]

# Text DPD buckets counted as non-performing when the bucket is delivered as text.
NPL_TEXT_BUCKETS = ("90-120", "120+", "90+")


def missing_required_columns(loans: DataFrame) -> list[str]:
    """Required input columns that are absent (logged as a warning by ``behavioural_loans``)."""
    return [c for c in REQUIRED_COLUMNS if c not in loans.columns]


def filter_vintages(loans: DataFrame, months: Sequence[str] = DEFAULT_VINTAGES,
                    date_col: str = "disbursed_date") -> DataFrame:
    """Loans whose disbursal month (``yyyy-MM``) is one of ``months``."""
    return loans.filter(month_label(date_col).isin(*months))


def npl_with_fallback(loans: DataFrame) -> F.Column:
    """1 when the loan is 90+ days late, read from whichever status column the input has."""
    fields = {f.name: f.dataType for f in loans.schema.fields}
    if "dpd_bucket" in fields:
        if isinstance(fields["dpd_bucket"], T.StringType):
            hit = F.col("dpd_bucket").isin(*NPL_TEXT_BUCKETS)
        else:
            hit = F.col("dpd_bucket") >= 90
    elif "last_delinquency_status" in fields:
        hit = F.col("last_delinquency_status").rlike("90|120|Default")
    else:
        hit = F.lit(False)
    return F.when(F.coalesce(hit, F.lit(False)), 1).otherwise(0).cast("int")


def behavioural_loans(enriched: DataFrame, months: Sequence[str] | None = DEFAULT_VINTAGES,
                      keywords: Sequence[str] = rules.CHARGE_OFF_KEYWORDS,
                      cogs_rate: float = DEFAULT_COGS_RATE, default_cac: float = DEFAULT_CAC,
                      carry: dict[str, str] | None = None) -> DataFrame:
    """Restate ledger loans of the chosen vintages (``yyyy-MM``; None keeps all) on the behavioural basis.

    ``carry`` maps extra input columns to output names kept beside the
    behavioural columns (for example the ledger's own flags, to compare bases
    in one pass).
    """
    carry = carry or {}
    missing = missing_required_columns(enriched)
    if missing:
        log.warning("behavioural loans: required columns missing: %s", ", ".join(missing))
    cols = set(enriched.columns)

    def opt(name: str, default=None):
        return F.col(name) if name in cols else F.lit(default)

    def paid(name: str):
        return F.coalesce(opt(name), F.lit(0.0)).cast("double")

    df = enriched if months is None else filter_vintages(enriched, months)
    df = df.withColumn("vintage", month_label("disbursed_date"))
    funded = F.col("funded_amount")
    charged = (rules.charged_off_by_keyword(F.col("final_status"), keywords) if "final_status" in cols
               else F.lit(0).cast("int"))
    out = df.select(
        "loan_id", "user_id", "vintage", "disbursed_date", "funded_amount",
        opt("requested_amount").cast("double").alias("requested_amount"),
        "interest_rate", "loan_term_months", "risk_band", "risk_segment",
        opt("acquisition_channel").cast("string").alias("acquisition_channel"),
        opt("state").cast("string").alias("state"),
        opt("final_status").cast("string").alias("final_status"),
        charged.alias("charged_off"),
        npl_with_fallback(enriched).alias("has_npl"),
        F.col("expected_principal").alias("_exp_principal"),
        "expected_interest",
        paid("paid_principal").alias("paid_principal"),
        paid("paid_interest").alias("paid_interest"),
        paid("paid_fees").alias("_paid_fees"),
        paid("paid_penalties").alias("_paid_penalties"),
        F.coalesce(opt("total_cogs").cast("double"), funded * F.lit(cogs_rate)).alias("total_cogs"),
        F.coalesce(F.col("cac_amount"), F.lit(default_cac)).alias("cac_amount"),
        *[F.col(src).alias(dst) for src, dst in carry.items()],
    )
    revenue = F.col("paid_interest") + F.col("_paid_fees") + F.col("_paid_penalties")
    expected_yield = pct("expected_interest", "funded_amount")
    actual_yield = pct("paid_interest", "funded_amount")
    charge_off = F.when(F.col("charged_off") == 1, F.col("funded_amount") - F.col("paid_principal")) \
        .otherwise(F.lit(0.0))
    out = out.withColumns({
        "expected_total": F.col("_exp_principal") + F.col("expected_interest"),
        "total_collected": F.col("paid_principal") + revenue,
        "total_revenue": revenue,
        "interest_collection_rate": pct("paid_interest", "expected_interest"),
        "principal_collection_rate": pct("paid_principal", "_exp_principal"),
        "actual_yield_rate": actual_yield,
        "expected_yield_rate": expected_yield,
        "yield_gap": expected_yield - actual_yield,
        "charge_off_amount": charge_off,
    })
    financial = F.col("total_revenue") - F.col("charge_off_amount")
    contribution = financial - F.col("total_cogs")
    net = contribution - F.col("cac_amount")
    out = out.withColumns({
        "financial_margin": financial,
        "contribution_margin": contribution,
        "net_margin": net,
        "loss_rate": pct("charge_off_amount", "funded_amount"),
        "revenue_rate": pct("total_revenue", "funded_amount"),
        "net_margin_rate": pct(net, "funded_amount"),
    })
    return out.select(*BEHAVIOURAL_COLUMNS, *carry.values())


def _zsum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def customer_profiles(loans: DataFrame) -> DataFrame:
    """Lifetime profile per user from behavioural loans.

    One ``groupBy('user_id')`` whose aggregates all combine partially before
    the shuffle (including ``mode``), so a borrower holding a large share of
    all loans costs one partial row per input partition, not one hot task.
    """
    band = rules.band_value("risk_band")
    agg = loans.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("loan_count"),
        _zsum("funded_amount").alias("total_funded"),
        F.avg("funded_amount").alias("avg_loan_size"),
        F.avg("loan_term_months").alias("avg_term"),
        F.min("vintage").alias("first_vintage"),
        F.datediff(F.max("disbursed_date"), F.min("disbursed_date")).cast("int").alias("customer_tenure_days"),
        F.max(band).alias("worst_risk_band"),
        F.avg(band).alias("avg_risk_band"),
        F.mode("risk_segment", True).alias("_segment"),
        F.mode("acquisition_channel", True).alias("_channel"),
        F.mode("state", True).alias("_state"),
        F.sum(F.col("interest_rate") * F.col("funded_amount")).alias("_rate_x_funded"),
        _zsum("expected_interest").alias("total_expected_interest"),
        _zsum("paid_interest").alias("total_paid_interest"),
        _zsum("total_revenue").alias("total_revenue"),
        _zsum("charge_off_amount").alias("total_charge_off_amount"),
        _zsum("total_cogs").alias("total_cogs"),
        F.sum("charged_off").cast("bigint").alias("charged_off_loans"),
        F.max("charged_off").cast("int").alias("is_charged_off"),
        F.max("has_npl").cast("int").alias("has_npl"),
        F.max("cac_amount").alias("total_cac"),
        F.avg("principal_collection_rate").alias("avg_principal_coll_rate"),
    )
    apr = F.try_divide(F.coalesce(F.col("_rate_x_funded"), F.lit(0.0)), F.col("total_funded"))
    expected_yield = pct("total_expected_interest", "total_funded")
    actual_yield = pct("total_paid_interest", "total_funded")
    financial = F.col("total_revenue") - F.col("total_charge_off_amount")
    contribution = financial - F.col("total_cogs")
    net = contribution - F.col("total_cac")
    out = agg.withColumns({
        "primary_risk_segment": F.coalesce("_segment", F.lit(rules.UNKNOWN)),
        "channel": F.coalesce("_channel", F.lit(rules.UNKNOWN)),
        "state": F.coalesce("_state", F.lit(rules.UNKNOWN)),
        "avg_interest_rate": apr,
        "weighted_apr": apr,
        "interest_collection_rate": F.when(F.col("total_expected_interest") > 0,
                                           F.col("total_paid_interest") * 100.0 / F.col("total_expected_interest"))
                                    .otherwise(F.lit(0.0)),
        "actual_yield_rate": actual_yield,
        "expected_yield_rate": expected_yield,
        "yield_gap": expected_yield - actual_yield,
        "charge_off_rate": pct("charged_off_loans", "loan_count"),
        "financial_margin": financial,
        "contribution_margin": contribution,
        "net_margin": net,
        "loss_rate": pct("total_charge_off_amount", "total_funded"),
        "net_margin_rate": pct(net, "total_funded"),
        "ltv_cac_ratio": F.when(F.col("total_cac") > 0, financial / F.col("total_cac")).otherwise(F.lit(0.0)),
    })
    return out.select(*PROFILE_COLUMNS)


def repeat_customers(profiles: DataFrame) -> DataFrame:
    """Profiled customers, and how many and what share took more than one loan."""
    agg = profiles.agg(F.count(F.lit(1)).alias("customer_count"),
                       F.count_if(F.col("loan_count") > 1).alias("repeat_count"))
    return agg.withColumn("repeat_pct", pct("repeat_count", "customer_count"))


def portfolio_snapshot(loans: DataFrame) -> DataFrame:
    """Headline behavioural totals (one row)."""
    agg = loans.agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.countDistinct("user_id").alias("customer_count"),
        _zsum("funded_amount").alias("total_funded"),
        _zsum("total_revenue").alias("total_revenue"),
        F.coalesce(F.sum("charged_off"), F.lit(0)).cast("bigint").alias("charged_off_count"),
        _zsum("charge_off_amount").alias("loss_amount"),
        _zsum("net_margin").alias("total_net_margin"))
    return agg.select(
        "loan_count", "customer_count", "total_funded", "total_revenue", "charged_off_count",
        pct("charged_off_count", "loan_count").alias("charged_off_pct"),
        "loss_amount", pct("loss_amount", "total_funded").alias("loss_rate"),
        "total_net_margin", pct("total_net_margin", "total_funded").alias("net_margin_rate"))


def segment_summary(loans: DataFrame) -> DataFrame:
    """Behavioural performance per risk segment with its share of funding, in severity order."""
    agg = (loans.filter(F.col("risk_segment").isNotNull())
           .groupBy("risk_segment")
           .agg(F.count(F.lit(1)).alias("loans"),
                F.countDistinct("user_id").alias("customers"),
                _zsum("funded_amount").alias("total_funded"),
                _zsum("charge_off_amount").alias("total_loss"),
                _zsum("total_revenue").alias("total_revenue"),
                _zsum("total_cogs").alias("total_cogs"),
                _zsum("cac_amount").alias("total_cac"),
                _zsum("net_margin").alias("total_net_margin"),
                F.avg("interest_collection_rate").alias("avg_interest_collection_rate")))
    all_funded = F.sum("total_funded").over(Window.partitionBy())
    out = agg.select(
        "risk_segment", rules.severity_rank("risk_segment").alias("severity_rank"),
        "loans", "customers", "total_funded", "total_loss", "total_revenue", "total_cogs", "total_cac",
        "total_net_margin", "avg_interest_collection_rate",
        pct("total_loss", "total_funded").alias("loss_rate"),
        pct("total_net_margin", "total_funded").alias("net_margin_rate"),
        pct("total_funded", all_funded).alias("pct_portfolio"))
    return out.orderBy("severity_rank", "risk_segment")


def basis_reconciliation(enriched: DataFrame) -> DataFrame:
    """Ledger against behavioural charge-offs and net margins per vintage month (all vintages).

    Each ledger row is restated on the behavioural basis with its ledger
    flags carried along, so one aggregation compares both bases row by row.
    """
    both = behavioural_loans(enriched, months=None, carry={
        "vintage_month": "_vintage_month", "is_charged_off": "_ledger_flag",
        "total_charge_off": "_ledger_charge_off", "net_margin": "_ledger_net_margin"})
    return (both.groupBy(F.col("_vintage_month").alias("vintage_month"))
            .agg(F.count_if(F.col("_ledger_flag")).alias("ledger_charged_off"),
                 F.sum("charged_off").cast("bigint").alias("behavioural_charged_off"),
                 F.sum("_ledger_charge_off").alias("ledger_charge_off"),
                 F.sum("charge_off_amount").alias("behavioural_charge_off"),
                 F.sum("_ledger_net_margin").alias("ledger_net_margin"),
                 F.sum("net_margin").alias("behavioural_net_margin"),
                 F.count_if(F.col("_ledger_flag") != (F.col("charged_off") == 1)).alias("disagreeing_loans")))


def profitable_share(profiles: DataFrame, by: tuple[str, ...] = ("worst_risk_band",)) -> DataFrame:
    """Share of profitable and loss-making customers and their margin rates per group.

    Groups are the worst band by default; ``by=("worst_risk_band", "cluster_label")`` splits each
    band by segment label (segmented profiles).
    """
    prof = F.col("net_margin") > 0
    loss = F.col("net_margin") < 0
    agg = profiles.groupBy(*by).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(prof).alias("profitable"),
        F.count_if(loss).alias("loss_making"),
        F.sum(F.when(prof, F.col("net_margin"))).alias("_p_nm"),
        F.sum(F.when(prof, F.col("total_funded"))).alias("_p_f"),
        F.sum(F.when(loss, F.col("net_margin"))).alias("_l_nm"),
        F.sum(F.when(loss, F.col("total_funded"))).alias("_l_f"))
    return agg.select(
        *by, "customers", "profitable", "loss_making",
        pct("profitable", "customers").alias("profitable_pct"),
        pct("loss_making", "customers").alias("loss_making_pct"),
        pct("_p_nm", "_p_f").alias("profitable_margin_rate"),
        pct("_l_nm", "_l_f").alias("loss_making_margin_rate"))
