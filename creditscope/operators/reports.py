"""Portfolio reports and what-if tables on the ledger basis.

These read the marts, whose size is bounded by the number of vintages or of
(segment, band) pairs, never by the number of loans; the windows without a
partition key below therefore run over a handful of rows.  The two reports
that read the loan ledger (``npl_balance_rate``, ``cac_double_count``) are
ordinary distributed aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditscope.functions import rules
from creditscope.functions.arith import pct, ratio
from creditscope.functions.dates import month_label


def _sum(c: str):
    return F.sum(c)


def portfolio_kpis(vintages: DataFrame) -> DataFrame:
    """Headline figures: totals over vintages, margin and loss rates, collection, mean size and rate."""
    agg = vintages.agg(
        F.sum("loan_count").cast("bigint").alias("total_loans"),
        _sum("total_funded").alias("total_funded"),
        _sum("total_revenue").alias("total_revenue"),
        _sum("total_charge_off").alias("total_charge_off"),
        _sum("total_cogs").alias("total_cogs"),
        _sum("total_cac").alias("total_cac"),
        _sum("total_financial_margin").alias("total_financial_margin"),
        _sum("total_contribution_margin").alias("total_contribution_margin"),
        _sum("total_net_margin").alias("total_net_margin"),
        _sum("total_interest_paid").alias("_paid_interest"),
        _sum("total_expected_interest").alias("_expected_interest"),
        F.sum(F.col("avg_interest_rate") * F.col("loan_count")).alias("_rate_x_loans"),
    )
    return agg.select(
        "total_loans", "total_funded", "total_revenue", "total_charge_off", "total_cogs", "total_cac",
        "total_financial_margin", "total_contribution_margin", "total_net_margin",
        pct("total_net_margin", "total_funded").alias("net_margin_rate"),
        pct("total_charge_off", "total_funded").alias("loss_rate"),
        pct("_paid_interest", "_expected_interest").alias("interest_collection_rate"),
        ratio("total_funded", "total_loans").alias("avg_loan_size"),
        ratio("_rate_x_loans", "total_loans").alias("avg_interest_rate"),
    )


def vintage_trend(vintages: DataFrame) -> DataFrame:
    """Margin and loss rate per vintage, revenue and charge-offs in thousands, in month order."""
    return (vintages.select(
        "vintage_month",
        month_label("vintage_month").alias("vintage_label"),
        "net_margin_rate", "loss_rate",
        (F.col("total_revenue") / 1000.0).alias("revenue_thousands"),
        (F.col("total_charge_off") / 1000.0).alias("charge_off_thousands"))
        .orderBy("vintage_month"))


def portfolio_composition(risk: DataFrame) -> DataFrame:
    """Each band's share of funding, Unknown-segment rows removed from rows and divisor."""
    known = risk.filter(F.col("risk_segment") != rules.UNKNOWN)
    total = F.sum("total_funded").over(Window.partitionBy())
    return known.select("risk_segment", "risk_band", "total_funded",
                        pct("total_funded", total).alias("pct_funded"))


# Steps of the profit-and-loss bridge and the sign each KPI enters with.
WATERFALL_STEPS = (("Revenue", "total_revenue", 1.0), ("Charge-offs", "total_charge_off", -1.0),
                   ("COGS", "total_cogs", -1.0), ("CAC", "total_cac", -1.0))


def pnl_waterfall(kpis: DataFrame) -> DataFrame:
    """Five bridge steps in thousands from revenue to net margin, each with its starting level."""
    amounts = [F.lit(sign) * F.col(col) / 1000.0 for _, col, sign in WATERFALL_STEPS]
    steps = []
    start = F.lit(0.0)
    for i, ((name, _, _), amt) in enumerate(zip(WATERFALL_STEPS, amounts), start=1):
        steps.append(F.struct(F.lit(i).alias("step_order"), F.lit(name).alias("step"),
                              amt.alias("amount_thousands"), start.alias("start_thousands")))
        start = amt if i == 1 else start + amt
    net = amounts[0] + amounts[1] + amounts[2] + amounts[3]
    steps.append(F.struct(F.lit(5).alias("step_order"), F.lit("Net Margin").alias("step"),
                          net.alias("amount_thousands"), F.lit(0.0).alias("start_thousands")))
    out = kpis.select(F.explode(F.array(*steps)).alias("s")).select("s.*")
    return (out.withColumn("step_order", F.col("step_order").cast("int"))
            .withColumn("end_thousands", F.col("start_thousands") + F.col("amount_thousands"))
            .orderBy("step_order"))


def exclusion_scenario(risk: DataFrame, excluded: Sequence[str] = (rules.HIGH, rules.VERY_HIGH)) -> DataFrame:
    """What-if: net margin, funding and loss rate if the excluded segments were not lent to."""
    ex = F.col("risk_segment").isin(*excluded)
    kept = ~F.coalesce(ex, F.lit(False))

    def part(cond, col):
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0.0))
    agg = risk.agg(
        F.sum("total_net_margin").alias("current_net_margin"),
        part(ex, "total_net_margin").alias("_ex_nm"),
        part(kept, "total_funded").alias("remaining_funded"),
        F.sum("total_funded").alias("_all_funded"),
        part(kept, "total_charge_off").alias("_kept_co"),
        part(ex, "total_charge_off").alias("_ex_co"),
        F.sum("total_charge_off").alias("_all_co"))
    return agg.select(
        "current_net_margin",
        (-F.col("_ex_nm")).alias("margin_gain"),
        (F.col("current_net_margin") - F.col("_ex_nm")).alias("remaining_net_margin"),
        "remaining_funded",
        pct("remaining_funded", "_all_funded").alias("remaining_funded_share"),
        pct("_kept_co", "remaining_funded").alias("remaining_loss_rate"),
        pct("_ex_co", "_all_co").alias("loss_removed_share"))


def break_even_pricing(risk: DataFrame) -> DataFrame:
    """Rate increase (a fraction) each loss-making band needs to break even, and the target rate."""
    banded = risk.filter(F.col("risk_band").isNotNull())
    loss_fraction = F.lit(1.0) - F.col("loss_rate") / 100.0
    inc = F.try_divide(F.try_divide(-F.col("total_net_margin"), F.col("total_funded")), loss_fraction)
    out = banded.select("risk_segment", "risk_band", "avg_interest_rate", "loss_rate",
                        inc.alias("required_rate_increase"))
    keep = (F.col("required_rate_increase") > 0) | (
        F.col("required_rate_increase").isNull() & (F.col("loss_rate") == 100.0))
    return (out.filter(keep)
            .withColumn("target_rate", F.col("avg_interest_rate") + F.col("required_rate_increase"))
            .orderBy(F.col("required_rate_increase").asc_nulls_last(), "risk_segment", "risk_band"))


def _money_text(x) -> F.Column:
    r = F.bround(x, 0) + F.lit(0.0)
    body = F.format_number(F.abs(r), 0)
    return F.when(r < 0, F.concat(F.lit("-$"), body)).otherwise(F.concat(F.lit("$"), body))


def _rate_text(x) -> F.Column:
    """Nearest one-decimal text of the binary value (halves to even); NULL stays NULL."""
    text = F.call_function("format_number", x, F.lit("0.0"))
    return F.concat(F.when(text == "-0.0", F.lit("0.0")).otherwise(text), F.lit("%"))


def vintage_summary_table(vintages: DataFrame) -> DataFrame:
    """Printable vintage table: month, loans, funded as ``$1,234`` and rates as ``12.3%``."""
    return (vintages.select(
        month_label("vintage_month").alias("month"),
        F.col("loan_count").alias("loans"),
        _money_text(F.col("total_funded")).alias("funded"),
        _rate_text(F.col("loss_rate")).alias("loss_rate"),
        _rate_text(F.col("net_margin_rate")).alias("net_margin_rate"))
        .orderBy("month"))


def vintage_delinquency_rates(vintages: DataFrame) -> DataFrame:
    """NPL and charge-off rates as percentages of each vintage's loans."""
    return vintages.select("vintage_month",
                           pct("npl_count", "loan_count").alias("npl_rate"),
                           pct("charged_off_count", "loan_count").alias("charge_off_rate"))


def band_yield_analysis(risk: DataFrame) -> DataFrame:
    """Expected against actual yield per band, ranked numerically (non-numeric bands last, by text)."""
    banded = risk.filter(F.col("risk_band").isNotNull())
    num = F.col("risk_band").try_cast("double")
    w = Window.orderBy(num.asc_nulls_last(), F.col("risk_band"), F.col("risk_segment"))
    return banded.select("risk_segment", "risk_band",
                         F.row_number().over(w).cast("int").alias("band_rank"),
                         "expected_yield_rate", "actual_yield_rate", "yield_gap",
                         "interest_collection_rate").orderBy("band_rank")


def band_ltv_cac(risk: DataFrame, target: float = 3.0) -> DataFrame:
    """Revenue-to-CAC multiple per band against a target, with the margin-based multiple beside it."""
    rev = ratio("total_revenue", "total_cac")
    return risk.select("risk_segment", "risk_band", "avg_cac",
                       rev.alias("revenue_to_cac"),
                       ratio("total_financial_margin", "total_cac").alias("margin_to_cac"),
                       (rev >= F.lit(float(target))).alias("meets_target"))


def segment_rollup(risk: DataFrame) -> DataFrame:
    """Bands rolled up to segments: funding, share, and rates as ratios of sums and as plain means."""
    agg = risk.groupBy("risk_segment").agg(
        F.sum("total_funded").alias("total_funded"),
        F.sum("total_charge_off").alias("_co"),
        F.sum("total_net_margin").alias("_nm"),
        F.avg("loss_rate").alias("mean_band_loss_rate"),
        F.avg("net_margin_rate").alias("mean_band_net_margin_rate"))
    all_funded = F.sum("total_funded").over(Window.partitionBy())
    return agg.select("risk_segment", "total_funded",
                      pct("total_funded", all_funded).alias("funded_share"),
                      pct("_co", "total_funded").alias("loss_rate"),
                      pct("_nm", "total_funded").alias("net_margin_rate"),
                      "mean_band_loss_rate", "mean_band_net_margin_rate")


def npl_balance_rate(enriched: DataFrame) -> DataFrame:
    """Share of outstanding balance (last positive balance, NULL as 0) held by NPL loans, per vintage."""
    bal = F.coalesce(F.col("last_positive_capital_balance"), F.lit(0.0))
    agg = enriched.groupBy("vintage_month").agg(
        F.sum(bal).alias("total_balance"),
        F.sum(F.when(F.col("is_npl"), bal).otherwise(F.lit(0.0))).alias("npl_balance"))
    return agg.select("vintage_month", "total_balance", "npl_balance",
                      pct("npl_balance", "total_balance").alias("npl_balance_rate"))


def cac_double_count(enriched: DataFrame) -> DataFrame:
    """Acquisition cost the ledger charges more than once to borrowers with several loan rows."""
    agg = (enriched.filter(F.col("cac_amount").isNotNull())
           .groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("loan_rows"),
                F.max("cac_amount").alias("cac_per_customer"),
                F.sum("cac_amount").alias("cac_charged")))
    return (agg.filter(F.col("loan_rows") > 1)
            .withColumn("cac_excess", F.col("cac_charged") - F.col("cac_per_customer")))


def channel_unit_economics(enriched: DataFrame) -> DataFrame:
    """Ledger economics per acquisition channel: volume, acquisition cost, revenue, losses and margins.

    CAC is counted once per customer here (``customer_cac``) beside the
    ledger's per-loan sum, so repeat borrowing does not inflate a channel's cost.
    """
    per_user = (enriched.groupBy("acquisition_channel", "user_id")
                .agg(F.max("cac_amount").alias("_cac"), F.count(F.lit(1)).alias("_rows")))
    users = per_user.groupBy("acquisition_channel").agg(F.count(F.lit(1)).alias("customers"),
                                                        F.sum("_cac").alias("customer_cac"))
    loans = enriched.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("funded_amount").alias("total_funded"),
        F.sum("cac_amount").alias("ledger_cac"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_charge_off").alias("total_charge_off"),
        F.sum("net_margin").alias("total_net_margin"))
    out = loans.join(users, loans["acquisition_channel"].eqNullSafe(users["acquisition_channel"])).select(
        loans["acquisition_channel"], "loans", "customers", "total_funded", "customer_cac", "ledger_cac",
        "total_revenue", "total_charge_off", "total_net_margin")
    return out.withColumns({
        "cac_per_customer": ratio("customer_cac", "customers"),
        "revenue_to_cac": ratio("total_revenue", "customer_cac"),
        "loss_rate": pct("total_charge_off", "total_funded"),
        "net_margin_rate": pct("total_net_margin", "total_funded"),
    })


def state_risk_profile(enriched: DataFrame) -> DataFrame:
    """Loss, margin and NPL rates per borrower state, with each state's share of funding and charge-offs.

    Spellings that differ only in case are one state.  Loans without a state
    form a row of their own, so the shares add up to 100.
    """
    state = F.lower(F.when(F.col("state") != "", F.col("state")))
    rows = enriched.groupBy(state.alias("state")).agg(
        F.count_distinct("loan_id").alias("loan_count"), F.count_distinct("user_id").alias("customer_count"),
        F.sum("funded_amount").alias("total_funded"), F.sum("total_charge_off").alias("total_charge_off"),
        F.sum("net_margin").alias("total_net_margin"), F.count_if("is_npl").alias("npl_count"),
        F.count(F.lit(1)).alias("_rows"))
    every = Window.partitionBy(F.lit(0))   # one row a state
    rows = rows.withColumn("_funded", F.sum("total_funded").over(every)).withColumn("_charged", F.sum("total_charge_off").over(every))
    return rows.select("state", "loan_count", "customer_count", "total_funded", pct("total_funded", "_funded").alias("funded_share"),
                       "total_charge_off", pct("total_charge_off", "_charged").alias("charge_off_share"),
                       pct("total_charge_off", "total_funded").alias("loss_rate"), "total_net_margin",
                       pct("total_net_margin", "total_funded").alias("net_margin_rate"), "npl_count",
                       pct("npl_count", "_rows").alias("npl_rate"))
