"""Repayment totals per loan and paying borrower."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPAYMENT_TOTAL_COLUMNS = [
    "loan_id", "user_id", "total_principal_paid", "total_interest_paid", "total_fees_paid",
    "total_penalties_paid", "total_taxes_paid", "total_amount_collected", "last_payment_date",
    "count_repayments",
]


def repayment_totals(staged_repayments: DataFrame) -> DataFrame:
    """Per (loan_id, user_id): component sums, last payment day and transaction count.

    Sums skip NULLs (NULL when all are NULL).  A transaction's tax counts only
    when all three tax parts are present.  The input holds one row per
    ``repayment_id`` (staging deduplicates), so the distinct count is a plain
    count and needs no extra Expand/shuffle.
    """
    tax = F.col("tax_on_fees") + F.col("tax_on_interest") + F.col("tax_on_penalty")
    return (staged_repayments.groupBy("loan_id", "user_id")
            .agg(F.sum("paid_principal").alias("total_principal_paid"),
                 F.sum("paid_interest").alias("total_interest_paid"),
                 F.sum("paid_fees").alias("total_fees_paid"),
                 F.sum("paid_penalties").alias("total_penalties_paid"),
                 F.sum(tax).alias("total_taxes_paid"),
                 F.sum("total_paid_amount").alias("total_amount_collected"),
                 F.max("repayment_date").alias("last_payment_date"),
                 F.count("repayment_id").alias("count_repayments"))
            .select(*REPAYMENT_TOTAL_COLUMNS))


def loan_repayment_totals(totals: DataFrame) -> DataFrame:
    """Totals summed over all payers of a loan, NULL parts as 0 (the ledger's view)."""
    def z(c: str):
        return F.sum(F.coalesce(F.col(c), F.lit(0.0)))
    return (totals.groupBy("loan_id")
            .agg(z("total_principal_paid").alias("paid_principal"),
                 z("total_interest_paid").alias("paid_interest"),
                 z("total_fees_paid").alias("paid_fees"),
                 z("total_penalties_paid").alias("paid_penalties"),
                 z("total_taxes_paid").alias("paid_taxes"),
                 z("total_amount_collected").alias("total_collected"),
                 F.max("last_payment_date").alias("last_payment_date"),
                 F.sum(F.coalesce(F.col("count_repayments"), F.lit(0))).cast("bigint").alias("count_repayments")))
