"""Laws of the learned and approximate jobs on real tables (their exact values are not fixed)."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditscope.operators import segmentation as seg
from creditscope.plans import customers, operations
from creditscope.plans.customers import CustomerBook
from creditscope.plans.ledger import staged_snapshots


@pytest.fixture(scope="module")
def book(spark, small_dir):
    return CustomerBook(spark, small_dir, n_init=3)


def test_clusters_are_local_optima_numbered_by_margin(book):
    feats = book.features.toPandas().set_index("user_id")
    seg_pdf = book.segmented.toPandas().set_index("user_id")
    assert len(seg_pdf) == len(feats) and seg_pdf.cluster_id.notna().all()
    distinct_points = len(feats.drop_duplicates())
    assert seg_pdf.cluster_id.nunique() == min(4, distinct_points)
    z = feats[list(seg.Z_COLUMNS)]
    means = z.join(seg_pdf.cluster_id).groupby("cluster_id").mean()
    for uid, row in z.iterrows():
        d = ((means - row) ** 2).sum(axis=1)
        assert d[seg_pdf.cluster_id[uid]] <= d.min() + 1e-9
    rates = seg_pdf.groupby("cluster_id").net_margin_rate.mean()
    assert list(rates.sort_index().values) == sorted(rates.values, reverse=True)


def test_labels_follow_cluster_means(book):
    seg_pdf = book.segmented.toPandas()
    for cid, g in seg_pdf.groupby("cluster_id"):
        loss, margin, coll = g.loss_rate.mean(), g.net_margin_rate.mean(), g.interest_collection_rate.mean()
        if loss < 5 and margin > 0:
            want = "Profitable_Core"
        elif loss < 5 and margin <= 0:
            want = "Low_Risk_Thin_Margin"
        elif loss > 20 and margin < -20:
            want = "Toxic_High_Risk"
        elif coll > 80 and loss > 10:
            want = "Struggling_Attempting"
        else:
            want = f"Cluster_{cid}_Mixed"
        assert set(g.cluster_label) == {want}


def test_tagged_loans_export_round_trip(spark, small_dir):
    back = customers.tagged_loans_export(spark, small_dir)
    loans = customers.behavioural_loans(spark, small_dir)
    assert back.count() == loans.count()
    assert back.filter(F.col("cluster_id").isNull()).count() == 0


def test_elbow_curve_laws(spark, book):
    curve = seg.elbow_curve(book.features, ks=range(2, 5), n_init=2).toPandas()
    n = book.features.count()
    assert list(curve.k) == [2, 3, 4]
    assert (curve.wcss >= 0).all() and (curve.wcss <= n * 8 + 1e-6).all()


def test_approx_vintage_customers(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        approx = operations.approx_vintage_customers(spark, folder).toPandas().set_index("vintage_month")
        staged = staged_snapshots(spark, folder).withColumn("vintage_month", F.trunc("disbursed_date", "month"))
        exact = (staged.groupBy("vintage_month").agg(F.count(F.lit(1)).alias("n"),
                                                     F.countDistinct("loan_id").alias("loans"),
                                                     F.countDistinct("user_id").alias("users"))
                 .toPandas().set_index("vintage_month"))
        joined = approx.join(exact)
        assert (joined.snapshots == joined.n).all()
        for est, true in [("approx_loans", "loans"), ("approx_customers", "users")]:
            small = joined[true] <= 100
            assert (joined.loc[small, est] == joined.loc[small, true]).all()
            assert ((joined[est] - joined[true]).abs() <= 0.05 * joined[true]).all()


def test_approx_feature_medians_rank_bound(spark, book):
    approx = seg.feature_medians_approx(book.stored_profiles).toPandas().set_index("feature")
    profiles = book.stored_profiles.toPandas()
    for f in seg.FEATURES:
        vals = pd.to_numeric(profiles[f], errors="coerce").astype(float)
        vals = sorted(v for v in vals if pd.notna(v) and abs(v) != float("inf"))
        assert approx.loc[f, "n_values"] == len(vals)
        m = approx.loc[f, "approx_median"]
        lo = sum(v < m for v in vals) + 1
        hi = sum(v <= m for v in vals)
        assert min(abs(r - len(vals) / 2) for r in range(lo, hi + 1)) <= 0.01 * len(vals) + 1
