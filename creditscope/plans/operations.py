"""Jobs for delivery monitoring, risk views and keyed batch merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.operators import incremental, instalments, monitoring, rollforward, schedules, staging
from creditscope.plans.book import LoanBook
from creditscope.plans.refresh import DEFAULT_T0, raw_frames
from creditscope.session import new_output_dir
from creditscope.sources import raw as rawsrc
from creditscope.sources.files import publish_table
from creditscope.sources.raw import RawTables


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and business-date range of each raw table, as delivered (all its columns)."""
    names = (rawsrc.SNAPSHOTS, rawsrc.REPAYMENTS, rawsrc.BORROWERS, rawsrc.BORROWER_UPDATES)
    return monitoring.load_summary({n: spark.read.parquet(rawsrc.table_path(data_dir, n)) for n in names})


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a 15-day business-date lookback would miss, by table and arrival day."""
    t = RawTables(spark, data_dir)
    return monitoring.late_arrivals(t.snapshots, t.repayments)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys delivered more than once; conflicting keys are written to a quarantine table."""
    t = RawTables(spark, data_dir)
    path = f"{new_output_dir(spark, 'duplicate_deliveries')}/quarantine"
    dups = monitoring.duplicate_deliveries(t.snapshots, t.repayments, t.borrower_updates)
    publish_table(dups, path)
    everything = spark.read.parquet(path)
    everything.filter(F.col("conflicting")).write.parquet(f"{path}_conflicting")
    return everything.select(*dups.columns)


def schedule_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans whose chosen schedule cannot be fully read, written to a quarantine table."""
    path = f"{new_output_dir(spark, 'schedule_parse_quarantine')}/quarantine"
    problems = schedules.schedule_problems(LoanBook(spark, data_dir).staged_snapshots)
    publish_table(problems, path)
    return spark.read.parquet(path).select(*problems.columns)


def snapshot_dpd_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """DPD code, NPL flag and PAR bucket of every staged snapshot."""
    return monitoring.snapshot_dpd_codes(LoanBook(spark, data_dir).snapshots_without_schedules)


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month status transitions and roll rates."""
    return monitoring.delinquency_roll_rates(LoanBook(spark, data_dir).snapshots_without_schedules)


def collections_vs_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled against collected principal and interest per month."""
    book = LoanBook(spark, data_dir)
    return monitoring.collections_vs_schedule(book.loan_schedules, book.staged_repayments)


def vintage_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative charge-off rate by vintage and months on book."""
    return monitoring.vintage_loss_curve(LoanBook(spark, data_dir).snapshots_without_schedules)


def par_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outstanding balance by vintage and PAR bucket."""
    return monitoring.par_by_vintage(LoanBook(spark, data_dir).snapshots_without_schedules)


def risk_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band moves between the borrower export and the updated dimension."""
    book = LoanBook(spark, data_dir)
    return monitoring.risk_band_migration(book.staged_customers, book.customers)


def approx_vintage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct loans and customers per vintage."""
    return monitoring.approx_vintage_customers(LoanBook(spark, data_dir).snapshots_without_schedules)


LOOKBACK_COLUMNS = ["loan_id", "user_id", "limit_month", "_unique_id", "delinquency_status", "capital_balance"]


def lookback_rows(spark: SparkSession, data_dir: str, as_of: dt.date = incremental.DEFAULT_AS_OF,
                  days: int = incremental.DEFAULT_LOOKBACK_DAYS, first_load: bool = False) -> DataFrame:
    """Staged snapshots a refresh re-reads: limit_month within ``days`` before ``as_of``."""
    staged = LoanBook(spark, data_dir).staged_snapshots
    return incremental.lookback(staged, "limit_month", as_of, days, first_load).select(*LOOKBACK_COLUMNS)


def refresh_repayment_totals(spark: SparkSession, data_dir: str, as_of: dt.date = incremental.DEFAULT_AS_OF,
                             days: int = incremental.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Totals merged from an earlier state and the recomputed recently paid loans."""
    from creditscope.operators.repayments import repayment_totals
    staged = LoanBook(spark, data_dir).staged_repayments
    cutoff = F.date_sub(F.lit(as_of), days + 1)
    earlier = repayment_totals(staged.filter(F.col("repayment_date") <= cutoff))
    merged = incremental.refresh_repayment_totals(earlier, staged, as_of, days)
    return merged.select("loan_id", "user_id", "total_principal_paid", "total_interest_paid",
                         "total_amount_collected", "last_payment_date", "count_repayments")


def snapshot_upsert(spark: SparkSession, data_dir: str, t0=DEFAULT_T0, t1=None) -> DataFrame:
    """Staged snapshots up to ``t0`` merged with the rows arrived in ``(t0, t1]``.

    Keys that the batch delivers in differing versions at one time are written to
    the table ``tied_keys`` beside the merged one.
    """
    raw = raw_frames(spark, data_dir).snapshots
    target = incremental.stage_snapshots_for_merge(incremental.arrived(raw, "loaded_at", None, t0))
    batch = incremental.arrived(raw, "loaded_at", t0, t1)
    merged = incremental.snapshot_upsert(target, batch)
    out = new_output_dir(spark, "snapshot_upsert")
    publish_table(staging.conflicting_snapshot_versions(batch), f"{out}/tied_keys")
    path = f"{out}/staged_snapshots"
    publish_table(merged, path)
    return spark.read.parquet(path).select("loan_id", "user_id", "limit_month", "delinquency_status", "funded_amount",
                         "last_delinquency_status", "is_latest_snapshot", "snapshot_number", "_unique_id")


def repayment_upsert(spark: SparkSession, data_dir: str, t0=DEFAULT_T0, t1=None) -> DataFrame:
    """Staged repayments up to ``t0`` merged with the rows arrived in ``(t0, t1]``."""
    raw = raw_frames(spark, data_dir).repayments
    target = staging.stage_repayments(incremental.arrived(raw, "loaded_at", None, t0))
    merged = incremental.repayment_upsert(target, incremental.arrived(raw, "loaded_at", t0, t1))
    path = f"{new_output_dir(spark, 'repayment_upsert')}/staged_repayments"
    publish_table(merged, path)
    return spark.read.parquet(path).select("repayment_id", "loan_id", "user_id", "repayment_date", "total_paid_amount",
                         "paid_principal", "paid_interest")


def vintage_collection_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative collections of each vintage by months on book."""
    book = LoanBook(spark, data_dir)
    return monitoring.vintage_collection_curve(book.snapshots_without_schedules, book.staged_repayments)


def early_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans 30+ days past due within three months on book, per vintage."""
    return monitoring.early_delinquency(LoanBook(spark, data_dir).snapshots_without_schedules)


def cohort_repeat_borrowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each acquisition cohort with a second loan, by months since acquisition."""
    book = LoanBook(spark, data_dir)
    return monitoring.cohort_repeat_borrowing(book.snapshots_without_schedules, book.customers, book.hot_users)


def vintage_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month roll rates split by origination month."""
    return monitoring.delinquency_roll_rates(LoanBook(spark, data_dir).snapshots_without_schedules, by_vintage=True)


def instalment_payments(spark: SparkSession, data_dir: str, as_of: dt.date = incremental.DEFAULT_AS_OF) -> DataFrame:
    """What payments up to ``as_of`` settled of each instalment, and how late."""
    book = LoanBook(spark, data_dir)
    return instalments.instalment_payments(book.loan_schedules, book.staged_repayments, as_of)


def delinquency_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported delinquency against what schedules and payments imply, for every snapshot."""
    book = LoanBook(spark, data_dir)
    return instalments.delinquency_reconciliation(book.snapshots_without_schedules, book.loan_schedules, book.staged_repayments)


def balance_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outstanding principal from month to month; what no flow explains is written per loan and month."""
    book = LoanBook(spark, data_dir)
    snapshots, out = book.snapshots_without_schedules, new_output_dir(spark, "balance_rollforward")
    publish_table(rollforward.loan_flows(snapshots, book.staged_repayments), f"{out}/loan_flows")
    flows = spark.read.parquet(f"{out}/loan_flows")
    publish_table(flows.filter("unexplained != 0").select("loan_id", "month", (F.col("unexplained") / 100).alias("unexplained")),
                  f"{out}/unexplained")
    return rollforward.balance_rollforward(flows, snapshots)


def vintage_loss_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge-offs of each vintage at the age of the oldest one."""
    return rollforward.vintage_loss_forecast(LoanBook(spark, data_dir).snapshots_without_schedules)
