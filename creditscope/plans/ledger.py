"""Jobs for the staged tables, the loan ledger and the two marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditscope.operators import loans
from creditscope.plans.book import LoanBook


def staged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customer dimension from the borrower export."""
    return LoanBook(spark, data_dir).staged_customers


def borrower_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension after applying the borrower change feed."""
    return LoanBook(spark, data_dir).customers


def staged_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated snapshots with per-loan history columns."""
    return LoanBook(spark, data_dir).staged_snapshots


def staged_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per repayment transaction."""
    return LoanBook(spark, data_dir).staged_repayments


def loan_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened instalment schedules."""
    return LoanBook(spark, data_dir).loan_schedules


def schedule_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled totals per loan."""
    return LoanBook(spark, data_dir).schedule_totals


def repayment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repayment totals per loan and paying borrower."""
    return LoanBook(spark, data_dir).repayment_totals


def collapsed_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot histories collapsed to loan grain with final status flags."""
    return LoanBook(spark, data_dir).collapsed_loans


def enriched_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 42-column loan ledger."""
    return LoanBook(spark, data_dir).enriched_loans


def dim_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan mart in mart column order, also published as the ``dim_loans`` view."""
    df = loans.dim_loans(LoanBook(spark, data_dir).enriched_loans)
    df.createOrReplaceTempView("dim_loans")
    return df


def vintage_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vintage mart, also published as the ``fct_vintage_performance`` view."""
    df = LoanBook(spark, data_dir).vintage_performance
    df.createOrReplaceTempView("fct_vintage_performance")
    return df


def risk_segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk mart, also published as the ``fct_risk_segment_performance`` view."""
    df = LoanBook(spark, data_dir).risk_segment_performance
    df.createOrReplaceTempView("fct_risk_segment_performance")
    return df


def orphan_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans whose borrower has no customer row."""
    book = LoanBook(spark, data_dir)
    return loans.orphan_loans(book.collapsed_loans, book.customers)


def split_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans split into several ledger rows by changed terms."""
    return loans.split_loans(LoanBook(spark, data_dir).collapsed_loans)
