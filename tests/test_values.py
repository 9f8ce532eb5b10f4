"""Single values that are easy to get wrong: printed rates, schedule texts, exported texts, elapsed days, settled clusters."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from creditscope.operators import reports, schedules, segmentation
from creditscope.plans import operations
from creditscope.sources.files import read_csv, write_csv
from creditscope.streaming.jobs import daily_collections_stream


def test_printed_rates_are_the_nearest_and_keep_null(spark):
    values = {0.35: "0.3%", 0.45: "0.5%", 1.15: "1.1%", 0.25: "0.2%", 12.34: "12.3%", -4.0: "-4.0%", -0.04: "0.0%", None: None}
    rows = [(dt.date(2025, 1, 1) + dt.timedelta(31 * k), 1, 1.0, v, v) for k, v in enumerate(values)]
    table = spark.createDataFrame(rows, "vintage_month date, loan_count long, total_funded double, loss_rate double, net_margin_rate double")
    assert [r.loss_rate for r in reports.vintage_summary_table(table).collect()] == list(values.values())


@pytest.mark.parametrize("text, rows, reason", [
    ('\n[{"due_date": "2025-01-31", "payment_due": 1, "principal_due": 1, "interest_due": 0}]', 1, None),
    ('[{"due_date": "2025-01-31", "due_date": "2025-01-31", "payment_due": 1, "principal_due": 1, "interest_due": 0}]', 1, None),
    ('[{"due_date": "2025-01-31", "payment_due": 1}, 7]', 2, "bad_item"),
    ('[{"due_date": "2025-01-31", "payment_due": 1', 0, "invalid"), ("[1]]", 0, "invalid"), ("", 0, "invalid"),
    ('{"due_date": "2025-01-31"}', 0, "not_array"), (" [] ", 0, "empty")])
def test_schedule_texts(spark, text, rows, reason):
    staged = spark.createDataFrame([("1", dt.date(2025, 1, 31), text)], "loan_id string, limit_month date, original_schedule string")
    assert schedules.flatten_schedules(staged).count() == rows
    assert [r.reason for r in schedules.schedule_problems(staged).collect()] == ([reason] if reason else [])


def test_exported_texts_keep_blanks_and_stay_apart_from_null(spark, tmp_path):
    bands = [" 2", "2 ", "", None, "4.1", 'a "b", c']
    table = spark.createDataFrame([(k, b) for k, b in enumerate(bands)], "n int, risk_band string")
    write_csv(table, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), schema=table.schema)
    assert [r.risk_band for r in back.orderBy("n").collect()] == bands


def test_late_rows_count_elapsed_days_in_every_time_zone(spark):
    sent = "2025-03-01 12:00:00"   # daylight saving begins in New York on 2025-03-09
    rows = [(1, sent, "2025-03-16 11:30:00"), (2, sent, "2025-03-16 12:00:00"), (3, sent, "2025-03-16 12:00:01")]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    table = spark.createDataFrame(rows, "repayment_transaction_id long, e string, l string").select(
        "repayment_transaction_id", F.to_timestamp("e").alias("event_date"), F.to_timestamp("l").alias("loaded_at"),
        *[F.lit(1.0).alias(c) for c in ("amount_trans", "principalamount_trans", "interestamount_trans")]).checkpoint()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r.late_transactions for r in daily_collections_stream(table).collect()] == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_clusters_settle_on_unseparated_points(spark):
    cols = ["x", "y", "z"]
    points = spark.range(60_000, numPartitions=4).select("id", *[F.rand(seed=k).alias(c) for k, c in enumerate(cols)]).checkpoint()
    assigned, centers, cost = segmentation.lloyd_refine(points, cols, [[0.1, 0.1, 0.1], [0.2, 0.1, 0.1], [0.1, 0.2, 0.1], [0.1, 0.1, 0.2]])
    found = assigned.toPandas()
    means = found.groupby("cluster_id")[cols].mean().to_numpy()
    distance = ((found[cols].to_numpy()[:, None] - means) ** 2).sum(axis=2)
    own = distance[range(len(found)), found.cluster_id]
    assert (own <= distance.min(axis=1) + 1e-12).all()
    assert abs(cost - own.sum()) < 1e-6 and abs(means - centers).max() < 1e-9


@pytest.mark.parametrize("job", [operations.par_by_vintage, operations.snapshot_dpd_codes, operations.delinquency_roll_rates,
                                 operations.approx_vintage_customers])
def test_snapshot_jobs_leave_the_schedule_text_unread(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "loan_id" in plan and "original_schedule" not in plan


def test_long_schedules_are_read_once(spark):
    """Element types are looked up for a whole text, not again for each of its elements."""
    # Made up for the test: 5,000 instalments, one of them with an escaped character.
    item = '{"due_date": "2025-01-31", "payment_due": 1, "principal_due": 1, "interest_due": 0}'
    text = "[" + ", ".join([item] * 4999 + [item[:-1] + r', "note": "a\\b"}']) + "]"
    staged = spark.createDataFrame([("1", dt.date(2025, 1, 31), text)], "loan_id string, limit_month date, original_schedule string")
    begin = time.monotonic()
    assert schedules.flatten_schedules(staged).filter("expected_total_payment = 1").count() == 5000
    assert time.monotonic() - begin < 15
