"""The loan book: every staged, intermediate and mart relation of one raw folder, lazily.

Nothing here runs a Spark job.  Each property composes the operators into a
plan; jobs call ``.write`` / actions on the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from creditscope.operators import joins, loans, marts, repayments, schedules, staging
from creditscope.sources.raw import RawTables


@dataclass
class RawFrames:
    """The four raw deliveries as DataFrames (for example a slice by arrival time)."""

    snapshots: DataFrame
    repayments: DataFrame
    borrowers: DataFrame
    borrower_updates: DataFrame


class LoanBook:
    """Lazily composed relations over the raw deliveries in ``data_dir`` (or given frames).

    With ``schedule_totals`` that are known already, the ledger needs no schedule text.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None, raw: RawFrames | None = None,
                 schedule_totals: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = raw if raw is not None else RawTables(spark, data_dir)
        self.known_schedule_totals = schedule_totals

    @cached_property
    def staged_customers(self) -> DataFrame:
        return staging.stage_customers(self.raw.borrowers)

    @cached_property
    def customers(self) -> DataFrame:
        """The borrower dimension after applying the change feed."""
        return staging.borrower_upsert(self.staged_customers, self.raw.borrower_updates)

    @cached_property
    def staged_snapshots(self) -> DataFrame:
        return staging.stage_snapshots(self.raw.snapshots)

    @cached_property
    def snapshots_without_schedules(self) -> DataFrame:
        """Staged snapshots for jobs that need no schedule text; it stays unread."""
        return staging.stage_snapshots(self.raw.snapshots, schedules=False)

    @cached_property
    def staged_repayments(self) -> DataFrame:
        return staging.stage_repayments(self.raw.repayments)

    @cached_property
    def loan_schedules(self) -> DataFrame:
        return schedules.flatten_schedules(self.staged_snapshots)

    @cached_property
    def schedule_totals(self) -> DataFrame:
        if self.known_schedule_totals is not None:
            return self.known_schedule_totals
        return schedules.schedule_totals(self.loan_schedules)

    @cached_property
    def repayment_totals(self) -> DataFrame:
        return repayments.repayment_totals(self.staged_repayments)

    @cached_property
    def collapsed_loans(self) -> DataFrame:
        known = self.known_schedule_totals is not None
        return loans.collapse_snapshots(self.snapshots_without_schedules if known else self.staged_snapshots)

    @cached_property
    def hot_users(self) -> DataFrame:
        """Borrowers holding at least 1% of the snapshot rows (a bounded set, from one column scan)."""
        return joins.hot_keys(self.raw.snapshots.select(F.col("user_id").cast("string").alias("user_id")),
                              "user_id")

    @cached_property
    def enriched_loans(self) -> DataFrame:
        return loans.enrich_loans(self.collapsed_loans, self.customers, self.repayment_totals,
                                  self.schedule_totals, hot_users=self.hot_users)

    @cached_property
    def vintage_performance(self) -> DataFrame:
        return marts.vintage_performance(self.enriched_loans)

    @cached_property
    def risk_segment_performance(self) -> DataFrame:
        return marts.risk_segment_performance(self.enriched_loans)
