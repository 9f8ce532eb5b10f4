"""Streaming totals equal batch totals when deliveries arrive in several files, replayed and late."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditscope.sources.raw import RAW_SCHEMAS
from creditscope.streaming import jobs
from creditscope.streaming.sinks import current_rows
from tests.helpers import assert_same_rows

T = dt.datetime


def repayment(tid, loan, day, amount, loaded):
    # Transactions invented for the test.
    return (tid, loan, 7, T(2025, 1, day, 10), amount, amount * 0.8, amount * 0.2, 0.0, 0.0, 0.0, 0.0, 0.0, loaded)


@pytest.fixture()
def feed(spark, tmp_path):
    schema = RAW_SCHEMAS["repayments"]
    batches = [
        [repayment(1, 10, 1, 100.0, T(2025, 1, 1, 12)), repayment(2, 10, 2, 50.0, T(2025, 1, 2, 12))],
        [repayment(2, 10, 2, 50.0, T(2025, 1, 3, 12)), repayment(3, 11, 3, 70.0, T(2025, 1, 3, 12))],
        [repayment(4, 10, 1, 30.0, T(2025, 3, 1, 12))],  # arrives two months late for its day
    ]
    src = tmp_path / "repayments"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(src / f"part={i}"))
    # Flatten into one folder of files, oldest first, as a landing area would hold them.
    land = tmp_path / "land" / "repayments"
    land.mkdir(parents=True)
    n = 0
    for i in range(len(batches)):
        for f in sorted((src / f"part={i}").glob("*.parquet")):
            (land / f"{n:04d}.parquet").write_bytes(f.read_bytes())
            n += 1
    return tmp_path / "land", spark.createDataFrame([r for b in batches for r in b], schema)


def test_repayment_totals_stream(spark, feed, tmp_path):
    land, everything = feed
    stream = jobs.read_stream(spark, str(land), "repayments", files_per_trigger=1)
    table = jobs.run_to_table(jobs.repayment_totals_stream(stream), ["loan_id"], str(tmp_path / "out"))
    got = current_rows(spark, table, ["loan_id"]).select("loan_id", "total_amount_collected", "count_repayments")
    assert spark.read.parquet(table).select("batch").distinct().count() == 3
    distinct = everything.dropDuplicates(["repayment_transaction_id"])
    want = distinct.groupBy(F.col("loan_id").cast("string").alias("loan_id")).agg(
        F.sum("amount_trans"), F.count(F.lit(1)))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_daily_collections_stream_counts_late_rows(spark, feed, tmp_path):
    land, _ = feed
    stream = jobs.read_stream(spark, str(land), "repayments", files_per_trigger=1)
    table = jobs.run_to_table(jobs.daily_collections_stream(stream), ["repayment_date"], str(tmp_path / "out2"))
    rows = {r.repayment_date.day: r for r in current_rows(spark, table, ["repayment_date"]).collect()}
    assert rows[1].transactions == 2 and rows[1].collected == pytest.approx(130.0)
    assert rows[1].late_transactions == 1
    assert rows[2].transactions == 1  # the replayed transaction counts once


def test_loan_status_stream_history(spark, tmp_path):
    schema = RAW_SCHEMAS["loan_snapshots"]
    D = dt.date

    def snap(month, status, balance, loaded):
        # Snapshot rows invented for the test.
        return (1, 2, D(2025, 1, 5), month, status, 100.0, 100.0, balance, 0.2, None, None, None, "3", loaded)
    files = [[snap(D(2025, 1, 31), "Current", 100.0, T(2025, 2, 1))],
             [snap(D(2025, 2, 28), " Past due (1-29)", 60.0, T(2025, 3, 1))],
             [snap(D(2025, 1, 31), "Current", 90.0, T(2025, 3, 5)),  # re-delivered January
              snap(D(2025, 3, 31), None, 0.0, T(2025, 4, 1))]]
    land = tmp_path / "land" / "loan_snapshots"
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"s{i}"))
        land.mkdir(parents=True, exist_ok=True)
        for f in (tmp_path / f"s{i}").glob("*.parquet"):
            (land / f"{i:04d}.parquet").write_bytes(f.read_bytes())
    stream = jobs.read_stream(spark, str(tmp_path / "land"), "loan_snapshots", files_per_trigger=1)
    table = jobs.run_to_table(jobs.loan_status_stream(stream), ["loan_id", "user_id"], str(tmp_path / "o"))
    r = current_rows(spark, table, ["loan_id", "user_id"]).first()
    assert r.latest_month == D(2025, 3, 31) and r.delinquency_status is None
    assert r.last_delinquency_status == "Past due (1-29)" and r.last_positive_capital_balance == 60.0


def test_loan_status_is_kept_by_spark_expressions(spark, small_dir):
    """A Python call for each loan takes most of the time when there are millions of them."""
    status = jobs.loan_status_stream(jobs.read_stream(spark, small_dir, "loan_snapshots"))
    assert "Pandas" not in status._jdf.queryExecution().analyzed().toString()
