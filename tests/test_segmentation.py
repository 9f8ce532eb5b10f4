"""Segmentation: planted groups are found, assignments are local optima, reports match brute force."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditscope.operators import segmentation as seg


def planted(spark, n_per=30):
    rng = random.Random(3)
    rows = []
    for g, centre in enumerate([-6.0, 0.0, 6.0, 12.0]):
        for i in range(n_per):
            vals = [centre + rng.gauss(0, 0.3) for _ in seg.Z_COLUMNS]
            rows.append((f"u{g}_{i}", *vals, float(-g), float(g)))
    cols = ", ".join(f"{z} double" for z in seg.Z_COLUMNS)
    return spark.createDataFrame(rows, f"user_id string, {cols}, net_margin_rate double, loss_rate double")


def test_planted_groups_recovered_and_numbered(spark):
    df = planted(spark)
    clusters = seg.assign_clusters(df.select("user_id", *seg.Z_COLUMNS), df, k=4, n_init=3).collect()
    by_user = {r.user_id: r.cluster_id for r in clusters}
    for g in range(4):
        ids = {by_user[f"u{g}_{i}"] for i in range(30)}
        # Group g has mean margin -g, so descending margin numbers it g.
        assert ids == {g}


def test_every_point_nearest_its_cluster_mean(spark):
    rng = random.Random(5)
    rows = [(f"u{i}", *[rng.random() for _ in seg.Z_COLUMNS], rng.random(), rng.random()) for i in range(80)]
    cols = ", ".join(f"{z} double" for z in seg.Z_COLUMNS)
    df = spark.createDataFrame(rows, f"user_id string, {cols}, net_margin_rate double, loss_rate double")
    assigned = seg.assign_clusters(df.select("user_id", *seg.Z_COLUMNS), df, k=4, n_init=2)
    pdf = assigned.join(df, "user_id").toPandas()
    means = pdf.groupby("cluster_id")[list(seg.Z_COLUMNS)].mean()
    assert len(means) == 4
    for _, row in pdf.iterrows():
        d = ((means - row[list(seg.Z_COLUMNS)].astype(float)) ** 2).sum(axis=1)
        assert d.idxmin() == row["cluster_id"] or abs(d.min() - d[row["cluster_id"]]) < 1e-12


@pytest.fixture(scope="module")
def segmented(spark):
    # Profiles invented for the test, with a rule-based cluster id so every report has an exact answer.
    rng = random.Random(11)
    rows = []
    for i in range(60):
        cid = i % 3
        rows.append((f"u{i}", 1 + i % 4, 1000.0 + i, rng.uniform(0, 30), rng.uniform(-30, 20),
                     [0.0, 3.0, 4.1, 5.0][i % 4], ["Low Risk (1-2)", "High Risk (4-4.2)"][i % 2],
                     rng.uniform(-200, 200), rng.uniform(0, 100), rng.uniform(0, 50), rng.uniform(0, 5),
                     rng.uniform(-1, 1), i % 2, ["2025-01", "2025-02"][i % 2], rng.uniform(0, 60), cid,
                     ["Profitable_Core", "Toxic_High_Risk", "Cluster_2_Mixed"][cid]))
    schema = ("user_id string, loan_count long, total_funded double, loss_rate double, net_margin_rate double, "
              "worst_risk_band double, primary_risk_segment string, net_margin double, "
              "interest_collection_rate double, total_charge_off_amount double, ltv_cac_ratio double, "
              "yield_gap double, is_charged_off int, first_vintage string, total_cac double, cluster_id int, "
              "cluster_label string")
    df = spark.createDataFrame(rows, schema).withColumn("total_revenue", F.col("total_funded") * 0.1)
    return df


def test_cluster_summary_matches_pandas(segmented):
    pdf = segmented.toPandas()
    got = {r.cluster_id: r for r in seg.cluster_summary(segmented).collect()}
    for cid, g in pdf.groupby("cluster_id"):
        r = got[cid]
        assert r.customers == len(g)
        assert r.total_net_margin == pytest.approx(g.net_margin.sum())
        assert r.avg_ltv_cac == pytest.approx(g.ltv_cac_ratio.mean())
        assert r.loss_rate == pytest.approx(100 * g.total_charge_off_amount.sum() / g.total_funded.sum())
    bw = {r["rank"]: r.cluster_id for r in seg.best_worst_cluster(seg.cluster_summary(segmented)).collect()}
    rates = {cid: 100 * g.net_margin.sum() / g.total_funded.sum() for cid, g in pdf.groupby("cluster_id")}
    assert bw["best"] == max(rates, key=rates.get) and bw["worst"] == min(rates, key=rates.get)


def test_crosstab_and_pivot_totals(segmented):
    pdf = segmented.toPandas()
    cells = {(r.risk_segment, r.cluster_label): r.total_net_margin
             for r in seg.segment_cluster_crosstab(segmented).collect()}
    assert cells[("All", "All")] == pytest.approx(pdf.net_margin.sum())
    table = pd.crosstab(pdf.primary_risk_segment, pdf.cluster_label, values=pdf.net_margin, aggfunc="sum").fillna(0)
    for s in table.index:
        for lab in table.columns:
            assert cells[(s, lab)] == pytest.approx(table.loc[s, lab])
    assert len(cells) == (len(table.index) + 1) * (len(table.columns) + 1)
    pivot = seg.vintage_cluster_pivot(seg.vintage_cluster_performance(segmented)).collect()
    assert sum(r.customers for r in pivot) == len(pdf)


def test_label_based_reports(segmented):
    pdf = segmented.toPandas()
    avoid = seg.avoidable_losses(segmented).first()
    toxic = pdf[pdf.cluster_label == "Toxic_High_Risk"]
    assert avoid.customers == len(toxic) and avoid.avoidable_loss == pytest.approx(toxic.total_charge_off_amount.sum())
    none = seg.avoidable_losses(segmented, "No_Such_Label").first()
    assert (none.customers, none.avoidable_loss) == (0, 0.0)
    high = pdf[(pdf.worst_risk_band >= 4) & (pdf.net_margin > 0)]
    rows = {r.cluster_label: r for r in seg.profitable_high_risk(segmented).collect()}
    assert rows["All"].customers == len(high)
    comp = seg.band_cluster_composition(segmented).toPandas()
    assert comp.groupby("worst_risk_band").pct_of_band.sum().round(6).eq(100).all()
