"""Incremental maintenance: lookbacks, keyed merges and refresh of touched loans.

A refresh never trusts a partial history: every loan touched by newly
arrived rows (a snapshot, a repayment, or a change of its borrower) is
recomputed from its *whole* staged history and merged by key.  Touched keys
are applied with ``left_semi`` / ``left_anti`` joins, so the work of a
refresh grows with the touched loans plus one pass over the keys of the
stored tables, and nothing is deleted except rows replaced by newer ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditscope.operators import loans, repayments, schedules, staging
from creditscope.operators.staging import SNAPSHOT_COLUMNS, replace_groups, upsert

DEFAULT_AS_OF = dt.date(2026, 1, 31)
DEFAULT_LOOKBACK_DAYS = 15


def lookback(df: DataFrame, date_col: str, as_of: dt.date = DEFAULT_AS_OF, days: int = DEFAULT_LOOKBACK_DAYS,
             first_load: bool = False) -> DataFrame:
    """Rows whose business date is on or after ``as_of - days`` (inclusive, no upper bound).

    On a first load every row is kept.  NULL dates are excluded otherwise.
    """
    if first_load:
        return df
    return df.filter(F.col(date_col) >= F.date_sub(F.lit(as_of), days))


def arrived(df: DataFrame, time_col: str, after=None, until=None) -> DataFrame:
    """Rows whose arrival time lies in ``(after, until]`` (an open bound when None)."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col(time_col) > F.lit(after))
    if until is not None:
        cond = cond & (F.col(time_col) <= F.lit(until))
    return df.filter(cond)


# ------------------------------------------------------------------ repayment totals

def refresh_repayment_totals(totals: DataFrame, staged_repayments: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                             days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Recompute totals of loans paid on or after ``as_of - days`` from their whole history; merge on loan_id."""
    affected = (staged_repayments.filter(F.col("repayment_date") >= F.date_sub(F.lit(as_of), days))
                .select("loan_id").distinct())
    recomputed = repayments.repayment_totals(staged_repayments.join(affected, "loan_id", "left_semi"))
    return replace_groups(totals, recomputed.select(*totals.columns), ["loan_id"])


# ------------------------------------------------------------------ keyed batch merges

def snapshot_upsert(target: DataFrame, raw_batch: DataFrame) -> DataFrame:
    """Merge newly arrived raw snapshot rows into staged snapshots kept in merge form.

    ``target`` comes from ``stage_snapshots_for_merge`` (it keeps
    ``loaded_at`` and each row's own ``_founded_amount``).  Each batch key
    replaces or inserts its row when it is the newer delivery; the history
    columns of every touched loan are recomputed over its full history.
    Replaying a batch changes nothing.  Of differing versions delivered at the
    same time one stays, the same as in staging;
    ``staging.conflicting_snapshot_versions`` lists their keys.
    """
    typed = staging.type_snapshots(raw_batch)
    touched = typed.select("loan_id", "user_id").distinct()
    history = (target.join(touched, ["loan_id", "user_id"], "left_semi")
               .withColumn("founded_amount", F.col("_founded_amount"))
               .select(*typed.columns))
    candidates = history.unionByName(staging.keyed(typed)).repartition("loan_id")
    recomputed = (staging.add_snapshot_history(staging.latest_snapshot_versions(candidates))
                  .withColumn("_founded_amount", F.col("founded_amount")))
    kept = target.join(touched, ["loan_id", "user_id"], "left_anti")
    return kept.unionByName(recomputed.select(*target.columns))


def repayment_upsert(target: DataFrame, raw_batch: DataFrame) -> DataFrame:
    """Merge newly arrived repayment rows into staged repayments on ``repayment_id``."""
    batch = staging.stage_repayments(raw_batch, keep_loaded_at="loaded_at" in target.columns)
    # Transaction ids are never NULL.
    return upsert(target, batch, ["repayment_id"], null_safe=False)


def stage_snapshots_for_merge(raw: DataFrame) -> DataFrame:
    """Staged snapshots that keep what a later merge needs: ``loaded_at`` and the raw funded amount."""
    typed = staging.keyed(staging.type_snapshots(raw)).repartition("loan_id")
    staged = staging.add_snapshot_history(staging.latest_snapshot_versions(typed))
    return staged.select(*SNAPSHOT_COLUMNS, "loaded_at", F.col("founded_amount").alias("_founded_amount"))


# ------------------------------------------------------------------ the loan ledger

def refresh_enriched(enriched: DataFrame, staged_snapshots: DataFrame, customers: DataFrame,
                     totals: DataFrame, schedule_totals: DataFrame, touched_loans: DataFrame) -> DataFrame:
    """Replace the ledger rows of ``touched_loans`` (one ``loan_id`` column) by rows rebuilt from full history."""
    snaps = staged_snapshots.join(touched_loans, "loan_id", "left_semi").select(*SNAPSHOT_COLUMNS)
    rebuilt = loans.enrich_loans(loans.collapse_snapshots(snaps), customers,
                                 totals.join(touched_loans, "loan_id", "left_semi"),
                                 schedule_totals.join(touched_loans, "loan_id", "left_semi"))
    kept = enriched.join(touched_loans, "loan_id", "left_anti")
    return kept.unionByName(rebuilt.select(*enriched.columns))


def replace_loans(target: DataFrame, rebuilt: DataFrame, loans_done: DataFrame) -> DataFrame:
    """Drop every target row of the loans in ``loans_done`` and add their rebuilt rows (possibly none)."""
    return target.join(loans_done, "loan_id", "left_anti").unionByName(rebuilt.select(*target.columns))


def refresh_schedules(schedule_rows: DataFrame, staged_snapshots: DataFrame, touched_loans: DataFrame) -> DataFrame:
    """Replace the instalments of touched loans as a whole."""
    snaps = staged_snapshots.join(touched_loans, "loan_id", "left_semi").select(*SNAPSHOT_COLUMNS)
    rebuilt = schedules.flatten_schedules(snaps)
    return schedule_rows.join(touched_loans, "loan_id", "left_anti").unionByName(rebuilt)
