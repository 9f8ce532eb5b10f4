"""Customer segmentation: feature matrix, k-means clusters and their business labels.

Only bounded results reach the driver: k centroids, their costs and one
mean per cluster.  Features are checkpointed once and reused by every fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditscope.functions.arith import finite, pct
from creditscope.operators.stats import approx_medians, exact_medians
from creditscope.session import work_root

# The eight clustering features, in matrix order.
FEATURES = ("loan_count", "avg_interest_rate", "interest_collection_rate", "yield_gap", "loss_rate",
            "net_margin_rate", "total_funded", "avg_principal_coll_rate")
# Documented business weights per feature, in the same order (off by default).
FEATURE_WEIGHTS = (1.0, 1.0, 1.5, 1.2, 1.3, 1.5, 1.0, 1.2)

Z_COLUMNS = tuple(f"z_{f}" for f in FEATURES)
W_COLUMNS = tuple(f"w_{f}" for f in FEATURES)

# Squared distance up to which rounding alone may part a point from the mean of its copies.
_ON_CENTER = 1e-18

# Cluster label thresholds on cluster means (percent).
PROFITABLE_CORE = "Profitable_Core"
LOW_RISK_THIN_MARGIN = "Low_Risk_Thin_Margin"
TOXIC_HIGH_RISK = "Toxic_High_Risk"
STRUGGLING_ATTEMPTING = "Struggling_Attempting"


def feature_medians(profiles: DataFrame, cols: Sequence[str] = FEATURES) -> dict[str, float | None]:
    """Exact median of the finite values of each feature: one bounded row per feature."""
    return {r["feature"]: r["median"] for r in exact_medians(profiles, cols, tiebreak="user_id").collect()}


def impute_features(profiles: DataFrame, cols: Sequence[str] = FEATURES,
                    medians: dict[str, float | None] | None = None) -> DataFrame:
    """Replace NULL, NaN and infinite feature values by the exact median of the finite ones.

    The medians enter the projection as literals; ``medians`` gives those of an earlier fit.
    """
    med = feature_medians(profiles, cols) if medians is None else medians
    return profiles.select("user_id", *[
        F.when(finite(c), F.col(c).cast("double")).otherwise(F.lit(med[c]).cast("double")).alias(c)
        for c in cols])


def feature_moments(imputed: DataFrame, cols: Sequence[str] = FEATURES) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population deviation of each feature, from one aggregated row."""
    stats = imputed.agg(*[F.avg(c).alias(f"_mu_{c}") for c in cols],
                        *[F.stddev_pop(c).alias(f"_sd_{c}") for c in cols]).first()
    return {c: (stats[f"_mu_{c}"], stats[f"_sd_{c}"]) for c in cols}


def standardize_features(imputed: DataFrame, cols: Sequence[str] = FEATURES,
                         moments: dict[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """z-scores with the population deviation; a constant column becomes 0.

    Means and deviations enter the projection as literals; ``moments`` gives those of an earlier fit.
    """
    out = []
    for c, (mu, sd) in (feature_moments(imputed, cols) if moments is None else moments).items():
        if sd is not None and sd > 0:
            out.append(((F.col(c) - F.lit(mu)) / F.lit(sd)).alias(f"z_{c}"))
        else:
            out.append(F.lit(0.0).alias(f"z_{c}"))
    return imputed.select("user_id", *out)


def clustering_features(profiles: DataFrame) -> DataFrame:
    """Standardized eight-feature matrix per customer: ``user_id`` and ``z_<feature>``."""
    return standardize_features(impute_features(profiles))


def feature_medians_approx(profiles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate medians of the clustering features for very large customer counts."""
    return approx_medians(profiles, list(FEATURES), accuracy)


def weight_features(features: DataFrame, weights: Sequence[float] = FEATURE_WEIGHTS) -> DataFrame:
    """Multiply each z column by its business weight: ``w_<feature>``."""
    return features.select("user_id", *[(F.col(z) * F.lit(float(w))).alias(f"w_{f}")
                                         for z, f, w in zip(Z_COLUMNS, FEATURES, weights)])


@dataclass
class KMeansFit:
    k: int
    centers: list[list[float]]
    cost: float


def _vectors(features: DataFrame, cols: Sequence[str]) -> DataFrame:
    work_root(features.sparkSession)
    assembled = VectorAssembler(inputCols=list(cols), outputCol="features").transform(features)
    return assembled.select("user_id", "features").checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)


def _fit_one(vectors: DataFrame, k: int, seed: int, max_iter: int) -> KMeansFit:
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, initMode="k-means||").fit(vectors)
    return KMeansFit(k, [list(map(float, c)) for c in model.clusterCenters()], float(model.summary.trainingCost))


def _best_fits(vectors: DataFrame, ks: Sequence[int], seed: int, n_init: int, max_iter: int,
               parallelism: int = 8) -> dict[int, KMeansFit]:
    """Lowest-cost fit of ``n_init`` seeded starts for each k.

    The starts are independent jobs over the same persisted vectors, so they
    are submitted concurrently; each start's iterations are short jobs whose
    latency, not data volume, dominates for customer-level features.
    """
    tasks = [(k, seed + start) for k in ks for start in range(n_init)]
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        fits = list(pool.map(lambda t: _fit_one(vectors, t[0], t[1], max_iter), tasks))
    best: dict[int, KMeansFit] = {}
    for fit in fits:
        if fit.k not in best or fit.cost < best[fit.k].cost:
            best[fit.k] = fit
    return best


def nearest_center(cols: Sequence[str], centers: list[list[float]]) -> Column:
    """Index of the nearest center (squared Euclidean), ties to the lower index."""
    cands = []
    for j, c in enumerate(centers):
        d = None
        for col, x in zip(cols, c):
            term = (F.col(col) - F.lit(x)) * (F.col(col) - F.lit(x))
            d = term if d is None else d + term
        cands.append(F.struct(d.alias("d"), F.lit(j).alias("j")))
    return F.array_min(F.array(*cands))["j"].cast("int")


def least_distance(cols: Sequence[str], centers: list[list[float]]) -> Column:
    """Squared distance to the nearest center."""
    return F.array_min(F.array(*[sum(((F.col(col) - F.lit(x)) * (F.col(col) - F.lit(x)) for col, x in zip(cols, c)), F.lit(0.0))
                                 for c in centers]))


def _furthest_points(features: DataFrame, cols: Sequence[str], centers: list[list[float]], n: int) -> list[list[float]]:
    """Up to ``n`` different points that are furthest from their nearest center and not on it."""
    points = (features.select(least_distance(cols, centers).alias("_distance"), *cols)
              .filter(F.col("_distance") > _ON_CENTER).distinct())
    return [[float(r[c]) for c in cols] for r in points.orderBy(F.desc("_distance"), *cols).limit(n).collect()]


def lloyd_refine(features: DataFrame, cols: Sequence[str],
                 centers: list[list[float]]) -> tuple[DataFrame, list[list[float]], float]:
    """Alternate nearest-center assignment and mean update until no row changes its cluster.

    Returns the assignment, the mean of each cluster and the sum of squared
    distances to them.  Every row is then nearest to the mean of its own
    cluster.  Each round is one distributed aggregation returning k means and
    the number of rows that moved.  The cost falls with every move, so the
    rounds end; should rounding bring back earlier centers, that is an error.
    """
    before, seen = None, set()
    while True:
        nearest = nearest_center(cols, centers)
        moved = F.count_if(nearest != nearest_center(cols, before)) if before else F.count(F.lit(1))
        rows = (features.groupBy(nearest.alias("cluster_id"))
                .agg(moved.alias("moved"), F.sum(least_distance(cols, centers)).alias("cost"),
                     *[F.avg(c).alias(c) for c in cols]).collect())
        means = {r["cluster_id"]: [float(r[c]) for c in cols] for r in rows}
        empty = [j for j in range(len(centers)) if j not in means]
        anew = dict(zip(empty, _furthest_points(features, cols, centers, len(empty)))) if empty else {}
        if not anew and not sum(r["moved"] for r in rows):
            return features.withColumn("cluster_id", nearest), centers, float(sum(r["cost"] for r in rows))
        before, centers = centers, [anew.get(j) or means.get(j, centers[j]) for j in range(len(centers))]
        if str(centers) in seen:
            raise RuntimeError("k-means does not settle: rows move between equally near centers")
        seen.add(str(centers))


def elbow_curve(features: DataFrame, ks: Sequence[int] = range(2, 8), n_init: int = 10, seed: int = 42,
                max_iter: int = 30, cols: Sequence[str] = Z_COLUMNS) -> DataFrame:
    """Within-cluster sum of squares of the best of ``n_init`` k-means starts for each k."""
    spark = features.sparkSession
    vectors = _vectors(features.select("user_id", *cols), cols)
    plain = features.select("user_id", *cols).checkpoint(eager=True)
    best = _best_fits(vectors, list(ks), seed, n_init, max_iter)
    vectors.unpersist()
    out = []
    for k in ks:
        out.append((int(k), lloyd_refine(plain, cols, best[k].centers)[2]))
    return spark.createDataFrame(out, "k int, wcss double")


def least_cost(features: DataFrame, start: list[list[float]], start_cost: float, seed: int = 42, n_init: int = 10,
               max_iter: int = 30, cols: Sequence[str] = Z_COLUMNS) -> float:
    """Cost of the best of ``n_init`` seeded k-means starts.

    If that exceeds ``start_cost``, the cost of the centers ``start``, the fit goes on from those instead.
    """
    vectors = _vectors(features.select("user_id", *cols), cols)
    fit = _best_fits(vectors, [len(start)], seed, n_init, max_iter)[len(start)]
    vectors.unpersist()
    cost = lloyd_refine(features, cols, fit.centers)[2]
    return cost if cost <= start_cost else min(start_cost, lloyd_refine(features, cols, start)[2])


def assign_clusters(features: DataFrame, profiles: DataFrame, k: int = 4, seed: int = 42, n_init: int = 10,
                    max_iter: int = 30, cols: Sequence[str] = Z_COLUMNS, model_path: str | None = None) -> DataFrame:
    """k-means cluster per customer: ``user_id, cluster_id``.

    The lowest-cost of ``n_init`` seeded starts is refined to a local optimum,
    then clusters are numbered by descending mean ``net_margin_rate`` of
    their customers (ties: lower mean ``loss_rate``).  With ``model_path``
    the final centers and their cost are kept there (k rows).
    """
    vectors = _vectors(features.select("user_id", *cols), cols)
    plain = features.select("user_id", *cols).checkpoint(eager=True)
    fit = _best_fits(vectors, [k], seed, n_init, max_iter)[k]
    vectors.unpersist()
    assigned, centers, cost = lloyd_refine(plain, cols, fit.centers)
    rates = (assigned.select("user_id", "cluster_id")
             .join(profiles.select("user_id", "net_margin_rate", "loss_rate"), "user_id", "left")
             .groupBy("cluster_id")
             .agg(F.avg("net_margin_rate").alias("m"), F.avg("loss_rate").alias("l"))
             .collect())
    present = sorted(rates, key=lambda r: (-(r["m"] if r["m"] is not None else float("-inf")),
                                           r["l"] if r["l"] is not None else float("inf"), r["cluster_id"]))
    order = [r["cluster_id"] for r in present]
    renumbered = [centers[j] for j in order]
    final = plain.withColumn("cluster_id", nearest_center(cols, renumbered))
    if model_path:
        spark = features.sparkSession
        model = spark.createDataFrame([(i, c, cost) for i, c in enumerate(renumbered)],
                                      "cluster_id int, center array<double>, cost double")
        model.write.mode("overwrite").parquet(model_path)
    return final.select("user_id", "cluster_id")


def cluster_label(cluster_id: Column, loss: Column, margin: Column, collection: Column) -> Column:
    """Business label of a cluster from its mean loss, margin and interest-collection rates."""
    return (F.when((loss < 5) & (margin > 0), PROFITABLE_CORE)
            .when((loss < 5) & (margin <= 0), LOW_RISK_THIN_MARGIN)
            .when((loss > 20) & (margin < -20), TOXIC_HIGH_RISK)
            .when((collection > 80) & (loss > 10), STRUGGLING_ATTEMPTING)
            .otherwise(F.concat(F.lit("Cluster_"), cluster_id.cast("string"), F.lit("_Mixed"))))


def label_clusters(profiles: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per cluster: mean loss, margin and collection rates and the resulting label."""
    means = (clusters.join(profiles, "user_id")
             .groupBy("cluster_id")
             .agg(F.avg("loss_rate").alias("avg_loss_rate"),
                  F.avg("net_margin_rate").alias("avg_net_margin_rate"),
                  F.avg("interest_collection_rate").alias("avg_interest_collection_rate")))
    return means.select(
        F.col("cluster_id").cast("int").alias("cluster_id"), "avg_loss_rate", "avg_net_margin_rate",
        "avg_interest_collection_rate",
        cluster_label(F.col("cluster_id"), F.col("avg_loss_rate"), F.col("avg_net_margin_rate"),
                      F.col("avg_interest_collection_rate")).alias("cluster_label"))


def segment_profiles(profiles: DataFrame, clusters: DataFrame) -> DataFrame:
    """Profiles with ``cluster_id`` and ``cluster_label`` (labels joined from a k-row table)."""
    labels = label_clusters(profiles, clusters).select("cluster_id", "cluster_label")
    return (profiles.join(clusters, "user_id", "left")
            .join(F.broadcast(labels), "cluster_id", "left")
            .select(*profiles.columns, F.col("cluster_id").cast("int").alias("cluster_id"), "cluster_label"))


# ----------------------------------------------------------------- cluster reports

def cluster_sizes(segmented: DataFrame) -> DataFrame:
    """Customers per cluster with its label."""
    return (segmented.groupBy("cluster_id", "cluster_label").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy("cluster_id"))


def cluster_summary(segmented: DataFrame) -> DataFrame:
    """Per cluster: volumes, losses, revenue, margins, collection, risk and unit economics."""
    agg = segmented.groupBy("cluster_id", "cluster_label").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("loan_count").cast("bigint").alias("total_loans"),
        F.sum("total_funded").alias("total_funded"),
        F.sum("total_charge_off_amount").alias("total_loss"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("net_margin").alias("total_net_margin"),
        F.sum("is_charged_off").cast("bigint").alias("charged_off_customers"),
        F.avg("interest_collection_rate").alias("avg_interest_collection_rate"),
        F.avg("yield_gap").alias("avg_yield_gap"),
        F.avg("worst_risk_band").alias("avg_worst_band"),
        F.avg("ltv_cac_ratio").alias("avg_ltv_cac"),
        F.avg("total_cac").alias("avg_cac"))
    return (agg.withColumn("loss_rate", pct("total_loss", "total_funded"))
            .withColumn("net_margin_rate", pct("total_net_margin", "total_funded"))
            .withColumn("charge_off_rate", pct("charged_off_customers", "customers"))
            .orderBy("cluster_id"))


def best_worst_cluster(summary: DataFrame) -> DataFrame:
    """The clusters with the highest and lowest net margin rate (NULL rates ignored, ties to lower id)."""
    rated = summary.filter(F.col("net_margin_rate").isNotNull())
    item = F.struct("cluster_id", "cluster_label", "net_margin_rate")
    agg = rated.agg(F.max_by(item, F.struct(F.col("net_margin_rate"), -F.col("cluster_id"))).alias("best"),
                    F.min_by(item, F.struct(F.col("net_margin_rate"), F.col("cluster_id"))).alias("worst"))
    rows = agg.select(F.explode(F.array(
        F.struct(F.lit("best").alias("rank"), F.col("best").alias("c")),
        F.struct(F.lit("worst").alias("rank"), F.col("worst").alias("c")))).alias("r"))
    return rows.filter(F.col("r.c").isNotNull()).select(
        F.col("r.rank").alias("rank"), F.col("r.c.cluster_id").cast("int").alias("cluster_id"),
        F.col("r.c.cluster_label").alias("cluster_label"), F.col("r.c.net_margin_rate").alias("net_margin_rate"))


ALL = "All"


def _zero_filled_grid(df: DataFrame, row_col: str, col_col: str, value: str, out: str) -> DataFrame:
    """Long-form ``(row, col, value)`` on the full grid of present values, empty cells as 0.

    Pivot on the (small) set of column values, fill zeros, and unpivot back;
    no pair of rows is ever formed.
    """
    labels = sorted(r[0] for r in df.select(col_col).distinct().collect())
    wide = df.groupBy(row_col).pivot(col_col, labels).agg(F.sum(value)).fillna(0)
    return wide.unpivot(row_col, labels, col_col, out)


def segment_cluster_crosstab(segmented: DataFrame) -> DataFrame:
    """Σ net margin by primary segment × cluster label with ``All`` totals; empty cells are 0.

    ``cube`` computes every cell and total in one aggregation; the zero cells
    of the (segments × labels) grid come from a pivot over the label values.
    """
    cube = (segmented.cube("primary_risk_segment", "cluster_label")
            .agg(F.sum("net_margin").alias("total_net_margin"),
                 F.grouping_id().alias("_g")))
    cells = cube.select(
        F.when(F.col("_g").bitwiseAND(2) > 0, F.lit(ALL)).otherwise(F.col("primary_risk_segment")).alias("risk_segment"),
        F.when(F.col("_g").bitwiseAND(1) > 0, F.lit(ALL)).otherwise(F.col("cluster_label")).alias("cluster_label"),
        "total_net_margin")
    grid = _zero_filled_grid(cells, "risk_segment", "cluster_label", "total_net_margin", "total_net_margin")
    return grid.select("risk_segment", "cluster_label", F.col("total_net_margin").cast("double"))


def profitable_high_risk(segmented: DataFrame, min_band: float = 4.0) -> DataFrame:
    """High-risk yet profitable customers per cluster label, plus an ``All`` row."""
    sel = segmented.filter((F.col("worst_risk_band") >= min_band) & (F.col("net_margin") > 0))
    per_label = sel.groupBy("cluster_label").agg(F.count(F.lit(1)).alias("customers"),
                                                 F.sum("net_margin").alias("total_net_margin"))
    total = sel.agg(F.lit(ALL).alias("cluster_label"), F.count(F.lit(1)).alias("customers"),
                    F.coalesce(F.sum("net_margin"), F.lit(0.0)).alias("total_net_margin"))
    return per_label.unionByName(total).orderBy(F.col("customers").desc(), "cluster_label")


def vintage_cluster_performance(segmented: DataFrame) -> DataFrame:
    """Customers, Σ net margin and mean loss rate per first vintage and cluster label."""
    return (segmented.groupBy("first_vintage", "cluster_label")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("net_margin").alias("total_net_margin"),
                 F.avg("loss_rate").alias("avg_loss_rate")))


def vintage_cluster_pivot(perf: DataFrame) -> DataFrame:
    """Customer counts on the full grid of present vintages × labels, zero-filled (long form)."""
    grid = _zero_filled_grid(perf, "first_vintage", "cluster_label", "customers", "customers")
    return grid.select("first_vintage", "cluster_label", F.col("customers").cast("bigint"))


def vintage_cluster_matrix(perf: DataFrame, labels: Sequence[str]) -> DataFrame:
    """The same counts as a matrix: one row per vintage, one column per label."""
    return (perf.groupBy("first_vintage").pivot("cluster_label", list(labels)).agg(F.sum("customers"))
            .fillna(0))


def cluster_unit_economics(summary: DataFrame) -> DataFrame:
    """Per-customer CAC, revenue, loss and lifetime value (net margin) per cluster."""
    def per(c: str):
        return F.try_divide(F.col(c), F.col("customers"))
    return summary.select("cluster_id", "cluster_label", F.col("avg_cac").alias("cac_per_customer"),
                          per("total_revenue").alias("revenue_per_customer"),
                          per("total_loss").alias("loss_per_customer"),
                          per("total_net_margin").alias("ltv_per_customer"), "avg_ltv_cac")


def band_cluster_composition(segmented: DataFrame) -> DataFrame:
    """Percent of each worst band's customers in each cluster; each band sums to 100."""
    counts = segmented.groupBy("worst_risk_band", "cluster_id").agg(F.count(F.lit(1)).alias("customers"))
    band_total = F.sum("customers").over(Window.partitionBy("worst_risk_band"))
    return counts.select("worst_risk_band", F.col("cluster_id").cast("int").alias("cluster_id"), "customers",
                         (F.col("customers") * 100.0 / band_total).alias("pct_of_band"))


def cluster_contribution(summary: DataFrame) -> DataFrame:
    """Net margin per cluster in thousands, flagged profitable when above 0."""
    return summary.select("cluster_id", "cluster_label",
                          (F.col("total_net_margin") / 1000.0).alias("net_margin_thousands"),
                          (F.col("total_net_margin") > 0).alias("is_profitable"))


def risk_return_points(segmented: DataFrame) -> DataFrame:
    """Each customer's loss rate against net margin rate, with segment and cluster."""
    return segmented.select("user_id", "loss_rate", "net_margin_rate", "primary_risk_segment", "cluster_id",
                            "cluster_label")


def avoidable_losses(segmented: DataFrame, label: str = TOXIC_HIGH_RISK) -> DataFrame:
    """Charge-offs avoided by pausing lending to the customers of one labelled cluster."""
    hit = F.col("cluster_label") == label
    return segmented.agg(F.lit(label).alias("label"),
                         F.count_if(hit).alias("customers"),
                         F.coalesce(F.sum(F.when(hit, F.col("total_charge_off_amount"))), F.lit(0.0))
                         .alias("avoidable_loss"))
