"""Incremental maintenance equals a full rebuild; merges are idempotent."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditscope.operators import incremental, staging
from creditscope.plans import operations, refresh
from creditscope.plans.ledger import enriched_loans, staged_repayments, staged_snapshots
from creditscope.sources.buckets import BucketedTables
from creditscope.sources.raw import RawTables
from tests.helpers import assert_same_rows

T0 = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def same(a, b):
    cols = a.columns
    try:
        assert_same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.select(*cols).collect()], cols)
    except AssertionError as err:
        print(err)
        return False
    return True


@pytest.mark.parametrize("which", ["small", "odd"])
def test_refresh_equals_rebuild(spark, small_dir, odd_dir, which, tmp_path):
    folder = small_dir if which == "small" else odd_dir
    out = refresh.incremental_portfolio_refresh(spark, folder, t0=T0, work_dir=str(tmp_path / "w"))
    full = enriched_loans(spark, folder).select(*refresh.REFRESH_COLUMNS)
    assert same(out, full)
    # Running the same refresh again on the refreshed state changes nothing.
    state = refresh.read_state(BucketedTables(spark, str(tmp_path / "w")))
    again = refresh.refresh_state(state, refresh.raw_slice(refresh.raw_frames(spark, folder), include_borrowers=False))
    assert same(again.enriched_loans.select(*refresh.REFRESH_COLUMNS), full)


def test_a_stopped_refresh_goes_on_and_takes_later_rows(spark, odd_dir, tmp_path, monkeypatch):
    """Stop in mid-refresh, let more rows arrive, go on: nothing is lost, and a further call changes nothing."""
    early, work = str(tmp_path / "early"), str(tmp_path / "w")
    arrived_by = {"loan_snapshots": "loaded_at", "repayments": "loaded_at", "borrowers": None, "borrower_updates": "updated_at"}
    for table, column in arrived_by.items():
        rows = spark.read.parquet(f"{odd_dir}/{table}.parquet")
        rows = rows.filter(F.col(column) <= dt.datetime(2025, 11, 15)) if column else rows
        rows.write.parquet(f"{early}/{table}.parquet")
    write = BucketedTables.write

    def stopping(store, table, *rest):
        if store.last_arrival is not None and table == "repayments":
            raise KeyboardInterrupt
        write(store, table, *rest)

    monkeypatch.setattr(BucketedTables, "write", stopping)
    with pytest.raises(KeyboardInterrupt):
        refresh.incremental_portfolio_refresh(spark, early, t0=T0, work_dir=work)
    monkeypatch.setattr(BucketedTables, "write", write)
    assert BucketedTables(spark, work).version == 0
    full = enriched_loans(spark, odd_dir).select(*refresh.REFRESH_COLUMNS)
    assert same(refresh.incremental_portfolio_refresh(spark, odd_dir, t0=T0, work_dir=work), full)
    assert BucketedTables(spark, work).version == 1
    refresh.incremental_portfolio_refresh(spark, odd_dir, t0=T0, work_dir=work)
    assert BucketedTables(spark, work).version == 1


def test_a_refresh_leaves_untouched_buckets_alone(spark, tmp_path):
    """One repayment arrives: only the bucket of its loan gets new files, and marts and ledger equal a rebuild."""
    from creditscope.plans.book import LoanBook, RawFrames
    from tests.portfolio_fixture import raw_frames as fixture_frames
    base, at = fixture_frames(spark), lambda day: F.lit(day).cast("timestamp")
    last = base.repayments.agg(F.max("repayment_transaction_id")).first()[0]
    late = F.when(F.col("repayment_transaction_id") == last, at("2026-03-01")).otherwise(at("2026-01-01"))
    raw = RawFrames(base.snapshots.withColumn("loaded_at", at("2026-01-01")), base.repayments.withColumn("loaded_at", late),
                    base.borrowers, base.borrower_updates.filter("false"))
    store = BucketedTables(spark, str(tmp_path / "w"), buckets=16)
    refresh.advance(store, raw, dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc))
    before = {name: dict(folders) for name, folders in store.folders.items()}
    refresh.advance(store, raw, dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc))
    after = BucketedTables(spark, str(tmp_path / "w")).folders
    loan = base.repayments.filter(F.col("repayment_transaction_id") == last).select(F.col("loan_id").cast("string"))
    for name in ("snapshots", "repayments", "enriched_loans", "schedules"):
        assert {b for b in after[name] if after[name][b] != before[name].get(b)} <= store.touched(loan)
        assert len(after[name]) > 1
    assert after["customers"] == before["customers"] and after["repayments"] != before["repayments"]
    state, full = refresh.read_state(store), LoanBook(spark, raw=raw)
    assert same(state.enriched_loans, full.enriched_loans) and same(state.vintage_performance, full.vintage_performance)


def test_a_half_written_version_is_never_read(spark, tmp_path):
    rows = spark.createDataFrame([(str(k), k) for k in range(50)], "loan_id string, x long")
    store = BucketedTables(spark, str(tmp_path), buckets=4)
    store.write("t", rows, "loan_id")
    store.publish(T0)
    store.write("t", rows.withColumn("x", F.lit(-1).cast("long")), "loan_id", {1})
    (tmp_path / "version-1").mkdir()
    again = BucketedTables(spark, str(tmp_path))
    assert again.version == 0 and again.buckets == 4 and again.read("t").filter("x < 0").count() == 0
    store.publish(T0)
    assert store.version == 2
    changed = BucketedTables(spark, str(tmp_path)).read("t")
    assert changed.count() == 50 and changed.filter("x < 0").count() == rows.filter(store.bucket("loan_id") == 1).count() > 0
    store.write("t", rows.limit(0), "loan_id")
    store.publish(T0)
    assert BucketedTables(spark, str(tmp_path)).read("t").count() == 0


def test_snapshot_upsert_equals_staging_and_replays(spark, odd_dir):
    raw = RawTables(spark, odd_dir).snapshots
    target = incremental.stage_snapshots_for_merge(incremental.arrived(raw, "loaded_at", None, T0))
    batch = incremental.arrived(raw, "loaded_at", T0, None)
    merged = incremental.snapshot_upsert(target, batch)
    cols = staging.SNAPSHOT_COLUMNS
    assert same(merged.select(*cols), staged_snapshots(spark, odd_dir))
    replayed = incremental.snapshot_upsert(merged, batch)
    assert same(replayed.select(*cols), staged_snapshots(spark, odd_dir))


def test_tied_versions_stay_once_and_are_reported(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(operations, "new_output_dir", lambda spark, name: str(tmp_path / name))
    merged = operations.snapshot_upsert(spark, odd_dir)
    assert merged.count() == merged.select("loan_id", "user_id", "limit_month").distinct().count()
    tied = spark.read.parquet(str(tmp_path / "snapshot_upsert" / "tied_keys"))
    assert tied.count() > 0 and tied.filter("versions < 2").count() == 0
    assert tied.join(merged, ["loan_id", "user_id", "limit_month"], "left_anti").count() == 0


def test_repayment_upsert_equals_staging(spark, odd_dir):
    raw = RawTables(spark, odd_dir).repayments
    target = staging.stage_repayments(incremental.arrived(raw, "loaded_at", None, T0))
    batch = incremental.arrived(raw, "loaded_at", T0, None)
    merged = incremental.repayment_upsert(target, batch)
    assert same(merged, staged_repayments(spark, odd_dir))
    assert same(incremental.repayment_upsert(merged, batch), staged_repayments(spark, odd_dir))


def test_borrower_upsert_batches_equal_one_pass(spark, odd_dir):
    t = RawTables(spark, odd_dir)
    base = staging.stage_customers(t.borrowers)
    one = staging.borrower_upsert(base, t.borrower_updates)
    cut = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    first = staging.borrower_upsert(base, incremental.arrived(t.borrower_updates, "updated_at", None, cut))
    two = staging.borrower_upsert(first, incremental.arrived(t.borrower_updates, "updated_at", cut, None))
    assert same(one, two)
    assert same(staging.borrower_upsert(one, t.borrower_updates), one)


def test_lookback_is_inclusive(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 16),), (dt.date(2026, 1, 15),), (None,)], "d date")
    kept = incremental.lookback(df, "d", dt.date(2026, 1, 31), 15).collect()
    assert [r.d for r in kept] == [dt.date(2026, 1, 16)]
    assert incremental.lookback(df, "d", dt.date(2026, 1, 31), 16).count() == 2
    assert incremental.lookback(df, "d", first_load=True).count() == 3


def test_daily_replay_reaches_rebuild_and_resumes(spark, tmp_path):
    from creditscope.plans.book import LoanBook, RawFrames
    from tests.portfolio_fixture import raw_frames as fixture_frames
    base = fixture_frames(spark)
    # Spread the invented deliveries over arrival days: each snapshot arrives the day after its month ends,
    # each repayment the day after it is made.
    snaps = base.snapshots.withColumn("loaded_at", F.date_add("limit_month", 1).cast("timestamp"))
    reps = base.repayments.withColumn("loaded_at", F.date_add(F.to_date("event_date"), 1).cast("timestamp"))
    raw = RawFrames(snaps, reps, base.borrowers, base.borrower_updates)
    days = refresh.arrival_days(raw)
    assert len(days) > 3
    work = str(tmp_path / "replay")
    # Stop after two days, then resume.
    partial = RawFrames(incremental.arrived(snaps, "loaded_at", None, refresh._end_of(days[1])),
                        incremental.arrived(reps, "loaded_at", None, refresh._end_of(days[1])),
                        base.borrowers, base.borrower_updates)
    refresh.replay_daily(spark, partial, work)
    final = refresh.replay_daily(spark, raw, work)
    full = LoanBook(spark, raw=raw).enriched_loans
    assert same(final.enriched_loans.select(*refresh.REPLAY_COLUMNS), full.select(*refresh.REPLAY_COLUMNS))
