"""Stored portfolio state and its incremental refresh.

The state holds customers, staged snapshots in merge form, staged repayments,
schedules, repayment and schedule totals, the loan ledger and both marts, in
buckets of loans or borrowers, with the last arrival time processed.  A refresh
reads only rows that arrived after that time, recomputes the touched loans from
full history, and rewrites only the buckets that hold them.  A new version of the
state counts when it is complete; a refresh that was stopped starts again from
the version before.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.operators import incremental, joins, loans, marts, repayments, schedules, staging
from creditscope.operators.incremental import arrived
from creditscope.plans.book import RawFrames
from creditscope.session import new_output_dir
from creditscope.sources.buckets import BucketedTables
from creditscope.sources.raw import RawTables

STATE_TABLES = ("customers", "snapshots", "repayments", "schedules", "repayment_totals", "schedule_totals",
                "enriched_loans", "vintage_performance", "risk_segment_performance")

# Default split of the arrival timeline for the refresh jobs: state up to T0, then the rows after it.
DEFAULT_T0 = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


@dataclass
class PortfolioState:
    customers: DataFrame
    snapshots: DataFrame
    repayments: DataFrame
    schedules: DataFrame
    repayment_totals: DataFrame
    schedule_totals: DataFrame
    enriched_loans: DataFrame
    vintage_performance: DataFrame
    risk_segment_performance: DataFrame
    last_arrival: dt.datetime | None

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STATE_TABLES}


def raw_slice(raw: RawFrames, after=None, until=None, include_borrowers: bool = True) -> RawFrames:
    """Raw rows that arrived in ``(after, until]``; the borrower export belongs to the first load only."""
    borrowers = raw.borrowers if include_borrowers else raw.borrowers.filter(F.lit(False))
    return RawFrames(arrived(raw.snapshots, "loaded_at", after, until),
                     arrived(raw.repayments, "loaded_at", after, until),
                     borrowers,
                     arrived(raw.borrower_updates, "updated_at", after, until))


def _lazy(name: str, df: DataFrame) -> DataFrame:
    return df


def build_state(raw: RawFrames, last_arrival=None, keep=_lazy) -> PortfolioState:
    """The full rebuild from raw rows.

    ``keep(name, df)`` may materialize each table (publish and read back)
    before dependent tables are computed; by default everything stays lazy.
    """
    customers = keep("customers", staging.borrower_upsert(staging.stage_customers(raw.borrowers),
                                                          raw.borrower_updates))
    snaps = keep("snapshots", incremental.stage_snapshots_for_merge(raw.snapshots))
    reps = keep("repayments", staging.stage_repayments(raw.repayments, keep_loaded_at=True))
    sched = keep("schedules", schedules.flatten_schedules(snaps))
    stot = keep("schedule_totals", schedules.schedule_totals(sched))
    rtot = keep("repayment_totals", repayments.repayment_totals(reps))
    hot = joins.hot_keys(raw.snapshots.select(F.col("user_id").cast("string").alias("user_id")), "user_id")
    enriched = keep("enriched_loans", loans.enrich_loans(loans.collapse_snapshots(snaps), customers, rtot, stot,
                                                         hot_users=hot))
    return PortfolioState(customers, snaps, reps, sched, rtot, stot, enriched,
                          keep("vintage_performance", marts.vintage_performance(enriched)),
                          keep("risk_segment_performance", marts.risk_segment_performance(enriched)),
                          last_arrival)


def refresh_state(state: PortfolioState, new: RawFrames, until=None, keep=_lazy) -> PortfolioState:
    """Apply newly arrived rows: merge staged tables, recompute touched loans, rebuild the marts.

    Rows at or before ``state.last_arrival`` are ignored, so a replayed
    batch changes nothing.  Differing versions of a snapshot delivered at the
    same time are resolved as the full rebuild resolves them.
    """
    after = state.last_arrival
    snaps_new = arrived(new.snapshots, "loaded_at", after, until)
    reps_new = arrived(new.repayments, "loaded_at", after, until)
    upd_new = arrived(new.borrower_updates, "updated_at", after, until)
    last = until if until is not None else _max_arrival(snaps_new, reps_new, upd_new, after)

    accepted, _ = staging.latest_customer_versions(staging.type_customers(upd_new))
    accepted = keep("_changed_customers", accepted.select(*staging.CUSTOMER_COLUMNS))
    customers = keep("customers", staging.upsert(state.customers, accepted, ["user_id"], null_safe=False))
    snaps = keep("snapshots", incremental.snapshot_upsert(state.snapshots, snaps_new))
    reps = keep("repayments", incremental.repayment_upsert(state.repayments, reps_new))

    new_snapshot_loans = staging.type_snapshots(snaps_new).select("loan_id").distinct()
    new_repayment_loans = staging.type_repayments(reps_new).select("loan_id").distinct()
    touched = keep("_touched_loans", new_snapshot_loans
                   .unionByName(new_repayment_loans)
                   .unionByName(snaps.join(accepted.select("user_id"), "user_id", "left_semi").select("loan_id"))
                   .distinct())

    # Schedules depend only on a loan's snapshots, repayment totals only on its repayments.
    sched = keep("schedules", incremental.refresh_schedules(state.schedules, snaps, new_snapshot_loans))
    stot = keep("schedule_totals", incremental.replace_loans(
        state.schedule_totals, schedules.schedule_totals(sched.join(new_snapshot_loans, "loan_id", "left_semi")),
        new_snapshot_loans))
    rtot = keep("repayment_totals", incremental.replace_loans(
        state.repayment_totals, repayments.repayment_totals(reps.join(new_repayment_loans, "loan_id", "left_semi")),
        new_repayment_loans))
    enriched = keep("enriched_loans", incremental.refresh_enriched(state.enriched_loans, snaps, customers, rtot,
                                                                   stot, touched))
    return PortfolioState(customers, snaps, reps, sched, rtot, stot, enriched,
                          keep("vintage_performance", marts.vintage_performance(enriched)),
                          keep("risk_segment_performance", marts.risk_segment_performance(enriched)),
                          last)


def _max_arrival(snaps: DataFrame, reps: DataFrame, upd: DataFrame, default):
    row = (snaps.select(F.col("loaded_at").alias("t"))
           .unionByName(reps.select(F.col("loaded_at").alias("t")))
           .unionByName(upd.select(F.col("updated_at").alias("t")))
           .agg(F.max("t")).first())
    return row[0] if row and row[0] is not None else default


#: What the rows of each stored table are dealt to buckets by; the marts are a bucket each.
KEYS = {"customers": "user_id", "vintage_performance": None, "risk_segment_performance": None}


def read_state(store: BucketedTables) -> PortfolioState:
    """The stored state as whole tables."""
    return PortfolioState(**{name: store.read(name) for name in STATE_TABLES}, last_arrival=store.last_arrival)


def advance(store: BucketedTables, raw: RawFrames, until: dt.datetime) -> None:
    """Apply what arrived since the stored version, up to ``until``, and publish the next one.

    An empty store takes the borrower export and all rows up to ``until``.
    """
    spark, after = store.spark, store.last_arrival
    if after is None:
        loans_only = users_only = None
    else:
        new = raw_slice(raw, after, until, include_borrowers=False)
        users = new.borrower_updates.select(F.col("user_id").cast("string").alias("user_id")).distinct()
        arrived_loans = [df.select(F.col("loan_id").cast("string").alias("loan_id")) for df in (new.snapshots, new.repayments)]
        of_users = store.read("snapshots").select("loan_id", "user_id").join(users, "user_id", "left_semi").select("loan_id")
        loans_only = store.touched(arrived_loans[0].union(arrived_loans[1]).union(of_users))
        users_only = store.touched(users)

    def keep(name: str, df: DataFrame) -> DataFrame:
        if name not in STATE_TABLES:
            folder = f"{store.root}/{name}/{uuid.uuid4().hex[:12]}"
            df.write.parquet(folder)
            return spark.read.schema(df.schema).parquet(folder)
        key = KEYS.get(name, "loan_id")
        store.write(name, df, key, {"loan_id": loans_only, "user_id": users_only, None: None}[key])
        # Later tables of touched loans need all customers, and the marts the whole ledger.
        return store.read(name, None if name in ("customers", "enriched_loans") else loans_only if key else None)

    if after is None:
        build_state(raw_slice(raw, None, until), last_arrival=until, keep=keep)
    else:
        parts = {name: store.read(name, None if KEYS.get(name, "loan_id") != "loan_id" else loans_only) for name in STATE_TABLES}
        refresh_state(PortfolioState(**parts, last_arrival=after), raw_slice(raw, include_borrowers=False), until, keep)
    store.publish(until)


def raw_frames(spark: SparkSession, data_dir: str) -> RawFrames:
    t = RawTables(spark, data_dir)
    return RawFrames(t.snapshots, t.repayments, t.borrowers, t.borrower_updates)


REFRESH_COLUMNS = ["loan_id", "user_id", "disbursed_date", "funded_amount", "requested_amount", "interest_rate",
                   "loan_term_months", "last_delinquency_status", "last_positive_capital_balance", "final_status",
                   "total_charge_off", "paid_principal", "paid_interest", "net_margin", "risk_band"]


def incremental_portfolio_refresh(spark: SparkSession, data_dir: str, t0=DEFAULT_T0, t1=None,
                                  work_dir: str | None = None) -> DataFrame:
    """Bring the portfolio in ``work_dir`` up to date with rows arrived up to ``t1`` (open: all there are).

    The first call builds the state from rows arrived up to ``t0``.  Every call
    then goes on from the newest complete version and applies what has arrived
    since.  Called again without new rows it changes nothing.  Returns the loan
    ledger read back from the stored state.
    """
    raw = raw_frames(spark, data_dir)
    store = BucketedTables(spark, work_dir or new_output_dir(spark, "incremental_portfolio_refresh"))
    if store.last_arrival is None:
        advance(store, raw, t0)
    new = raw_slice(raw, store.last_arrival, t1, include_borrowers=False)
    end = t1 if t1 is not None else _max_arrival(new.snapshots, new.repayments, new.borrower_updates, None)
    if end is not None and end.timestamp() > store.last_arrival.timestamp():
        advance(store, raw, end)
    return store.read("enriched_loans").select(*REFRESH_COLUMNS)


REPLAY_COLUMNS = ["loan_id", "user_id", "disbursed_date", "funded_amount", "requested_amount", "interest_rate",
                  "loan_term_months", "last_delinquency_status", "last_positive_capital_balance", "final_status",
                  "total_charge_off", "net_margin"]


def arrival_days(raw: RawFrames) -> list[dt.date]:
    """Distinct UTC arrival days of all deliveries (a bounded list: one entry per calendar day)."""
    from creditscope.functions.dates import utc_day
    days = (raw.snapshots.select(utc_day("loaded_at").alias("d"))
            .unionByName(raw.repayments.select(utc_day("loaded_at").alias("d")))
            .unionByName(raw.borrower_updates.select(utc_day("updated_at").alias("d")))
            .distinct().orderBy("d").collect())
    return [r["d"] for r in days if r["d"] is not None]


def _end_of(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc) \
        - dt.timedelta(microseconds=1)


def replay_daily(spark: SparkSession, raw: RawFrames, work_dir: str) -> PortfolioState:
    """Apply the refresh once per arrival day, in order, starting from empty tables.

    Each day ends with a version of the state in ``work_dir`` that records it; a
    rerun resumes after the last one.  The borrower export is loaded with the
    first day.
    """
    store = BucketedTables(spark, work_dir)
    for end in map(_end_of, arrival_days(raw)):
        if store.last_arrival is None or end.timestamp() > store.last_arrival.timestamp():
            advance(store, raw, end)
    return read_state(store)


def daily_refresh_replay(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replay the refresh per arrival day over the whole span; return the final ledger's key columns."""
    work_dir = work_dir or new_output_dir(spark, "daily_refresh_replay")
    state = replay_daily(spark, raw_frames(spark, data_dir), work_dir)
    return state.enriched_loans.select(*REPLAY_COLUMNS)
