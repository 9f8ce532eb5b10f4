"""Stored customer segments score later months as a plain calculation over the same rows does."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from creditscope.operators import revalidation, schedules, segmentation as seg
from creditscope.plans import customers
from creditscope.plans.book import LoanBook
from creditscope.sources.raw import RAW_SCHEMAS
from tests import portfolio_fixture

SCHEMA = "user_id string, " + ", ".join(f"{f} double" for f in seg.FEATURES)


def profiles(rng, users, shift=0.0):
    """Invented profiles in four groups; the last feature is the same for all."""
    return [(f"u{u}", *[10.0 * (u % 4) * (k % 3) + shift * (u % 2) + rng.random() for k in range(7)], 5.0 + shift) for u in users]


def scaled(rows, medians, means, deviations):
    x = np.array([[medians[k] if v is None or not math.isfinite(v) else v for k, v in enumerate(r[1:])] for r in rows])
    return np.where(deviations > 1e-12, (x - means) / np.where(deviations > 1e-12, deviations, 1), 0.0)


def test_later_months_are_scored_on_the_scale_of_the_first(spark, tmp_path):
    rng = random.Random(4)
    base = profiles(rng, range(40))
    base[3] = (*base[3][:2], None, float("nan"), *base[3][4:])
    later = profiles(rng, range(5, 50), shift=9.0)
    revalidation.fit_segments(spark.createDataFrame(base, SCHEMA), str(tmp_path / "model"), n_init=2)
    model = revalidation.read_segments(spark, str(tmp_path / "model"))

    medians = [np.median([r[k] for r in base if r[k] is not None and math.isfinite(r[k])]) for k in range(1, 9)]
    plain = scaled(base, medians, np.zeros(8), np.ones(8))
    scale = medians, plain.mean(axis=0), plain.std(axis=0)
    centers = np.array(model.centers)
    nearest = lambda rows: ((scaled(rows, *scale)[:, None] - centers) ** 2).sum(axis=2)
    then = {r[0]: c for r, c in zip(base, nearest(base).argmin(axis=1))}
    assert {r.user_id: r.cluster_id for r in model.clusters.collect()} == then
    for j in range(4):
        assert np.allclose(centers[j], scaled([r for r in base if then[r[0]] == j], *scale).mean(axis=0))

    features = model.features(spark.createDataFrame(later, SCHEMA)).checkpoint()
    count, cost, moved = revalidation.stored_fit(features, model)
    distance = nearest(later)
    assert (count, moved) == (45, sum(then.get(r[0], c) != c for r, c in zip(later, distance.argmin(axis=1))))
    assert cost == pytest.approx(distance.min(axis=1).sum())
    assert 0 < moved and revalidation.refit_cost(features, model, cost, n_init=2) < cost


def test_a_cluster_without_rows_starts_anew(spark):
    points = [(f"u{i}", float(x), 0.0) for i, x in enumerate([0, 0, 1, 1, 9, 9])]
    features = spark.createDataFrame(points, "user_id string, a double, b double")
    assigned, centers, cost = seg.lloyd_refine(features, ["a", "b"], [[0.0, 0.0], [5.0, 0.0], [500.0, 0.0]])
    assert cost == 0 and sorted(centers) == [[0.0, 0.0], [1.0, 0.0], [9.0, 0.0]]
    # With fewer different points than clusters, one stays empty.
    _, _, cost = seg.lloyd_refine(features.filter("a < 5"), ["a", "b"], [[0.0, 0.0], [5.0, 0.0], [500.0, 0.0]])
    assert cost == 0


def test_each_month_sees_only_its_own_past(spark, tmp_path):
    raw = portfolio_fixture.raw_frames(spark)
    rows = customers.revalidate_clusters(spark, raw, dt.date(2025, 8, 31), str(tmp_path / "model"), n_init=1).collect()
    # The loan of U4 is reported in September only; five customers don't fit on four centers any more.
    assert [(r.month_end, r.customers, r.moved_customers) for r in rows][0] == (dt.date(2025, 8, 31), 4, 0)
    assert (rows[0].stored_cost, rows[0].refit_cost, rows[0].cost_ratio) == (0, 0, None)
    assert rows[1].month_end == dt.date(2025, 9, 30) and rows[1].customers == 5
    assert rows[1].stored_cost >= rows[1].refit_cost > 0 and len(rows) == 2
    assert customers.revalidate_clusters(spark, raw, dt.date(2026, 1, 31), str(tmp_path / "none")).count() == 0


def test_month_ends():
    assert customers.month_ends(dt.date(2023, 12, 31), dt.date(2024, 3, 30)) == [
        dt.date(2023, 12, 31), dt.date(2024, 1, 31), dt.date(2024, 2, 29)]


def test_schedule_totals_of_all_months_serve_each_month(spark, tmp_path):
    """One reading of the schedules gives the totals as of every month, and the ledger then leaves the texts alone."""
    # Schedules made up for the test; loan 2 has none in its first month, and loan 1 gets another one later.
    text = '[{"due_date": "2025-02-28", "payment_due": %d, "principal_due": 1, "interest_due": 0}]'
    day = [dt.date(2025, m, 28) for m in (1, 2, 3)]
    staged = spark.createDataFrame([("1", day[0], text % 5), ("1", day[1], text % 6), ("2", day[0], None), ("2", day[2], text % 7)],
                                   "loan_id string, limit_month date, original_schedule string")
    dated = schedules.dated_schedule_totals(staged).checkpoint()
    for last in day:
        until = dated.filter(dated.schedule_month <= last).drop("schedule_month")
        alone = schedules.schedule_totals(schedules.flatten_schedules(staged.filter(staged.limit_month <= last)))
        assert sorted(until.collect()) == sorted(alone.collect())

    for table, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / table))
    ledger = LoanBook(spark, str(tmp_path), schedule_totals=dated.drop("schedule_month")).enriched_loans
    assert "original_schedule" not in ledger._jdf.queryExecution().executedPlan().toString()
