"""Jobs for the ledger-basis reports and what-if tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditscope.operators import reports
from creditscope.plans.book import LoanBook


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio headline figures."""
    return reports.portfolio_kpis(LoanBook(spark, data_dir).vintage_performance)


def vintage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin and loss rate per vintage in month order."""
    return reports.vintage_trend(LoanBook(spark, data_dir).vintage_performance)


def portfolio_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each band's share of funding."""
    return reports.portfolio_composition(LoanBook(spark, data_dir).risk_segment_performance)


def pnl_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit-and-loss bridge in thousands."""
    return reports.pnl_waterfall(reports.portfolio_kpis(LoanBook(spark, data_dir).vintage_performance))


def exclusion_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if without High and Very High risk lending."""
    return reports.exclusion_scenario(LoanBook(spark, data_dir).risk_segment_performance)


def break_even_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate increase per loss-making band to break even."""
    return reports.break_even_pricing(LoanBook(spark, data_dir).risk_segment_performance)


def vintage_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable vintage table."""
    return reports.vintage_summary_table(LoanBook(spark, data_dir).vintage_performance)


def vintage_delinquency_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """NPL and charge-off rates per vintage."""
    return reports.vintage_delinquency_rates(LoanBook(spark, data_dir).vintage_performance)


def band_yield_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected against actual yield per band."""
    return reports.band_yield_analysis(LoanBook(spark, data_dir).risk_segment_performance)


def band_ltv_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue-to-CAC multiple per band against a threefold target."""
    return reports.band_ltv_cac(LoanBook(spark, data_dir).risk_segment_performance)


def segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands rolled up to segments."""
    return reports.segment_rollup(LoanBook(spark, data_dir).risk_segment_performance)


def npl_balance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of outstanding balance held by NPL loans per vintage."""
    return reports.npl_balance_rate(LoanBook(spark, data_dir).enriched_loans)


def cac_double_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquisition cost charged repeatedly to repeat borrowers."""
    return reports.cac_double_count(LoanBook(spark, data_dir).enriched_loans)


def channel_unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger economics per acquisition channel."""
    return reports.channel_unit_economics(LoanBook(spark, data_dir).enriched_loans)


def state_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss, margin and NPL rates per borrower state."""
    return reports.state_risk_profile(LoanBook(spark, data_dir).enriched_loans)
