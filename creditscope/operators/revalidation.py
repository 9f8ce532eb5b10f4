"""Customer segments kept as a model, and how well they still fit later months.

A model is what scores a customer without a new fit: the medians, means and
deviations of the features and the cluster centers, all of bounded size, and
the cluster of each customer at the time, as a table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.operators import segmentation as seg


@dataclass(frozen=True)
class SegmentModel:
    """Feature scaling, cluster centers (by cluster id) and the customers' clusters when fitted."""

    medians: dict[str, float | None]
    moments: dict[str, tuple[float | None, float | None]]
    centers: list[list[float]]
    clusters: DataFrame

    def features(self, profiles: DataFrame) -> DataFrame:
        """``user_id`` and the ``z_<feature>`` columns on the scale of the fitted month.

        A feature that was constant then is 0 for every customer.
        """
        return seg.standardize_features(seg.impute_features(profiles, medians=self.medians), moments=self.moments)


def fit_segments(profiles: DataFrame, path: str, k: int = 4, seed: int = 42, n_init: int = 10) -> SegmentModel:
    """Cluster the customers of ``profiles`` and keep the model in the new folder ``path``.

    ``profiles`` is read several times; pass a stored table.
    """
    spark = profiles.sparkSession
    medians = seg.feature_medians(profiles)
    imputed = seg.impute_features(profiles, medians=medians)
    moments = seg.feature_moments(imputed)
    features = seg.standardize_features(imputed, moments=moments).checkpoint(eager=True)
    clusters = seg.assign_clusters(features, profiles, k=k, seed=seed, n_init=n_init, model_path=f"{path}/centers")
    clusters.write.parquet(f"{path}/clusters")
    spark.createDataFrame([(f, medians[f], *moments[f]) for f in seg.FEATURES],
                          "feature string, median double, mean double, deviation double").write.parquet(f"{path}/scaling")
    return read_segments(spark, path)


def read_segments(spark: SparkSession, path: str) -> SegmentModel:
    """The model that ``fit_segments`` kept in ``path``."""
    scaling = {r["feature"]: r for r in spark.read.parquet(f"{path}/scaling").collect()}
    centers = spark.read.parquet(f"{path}/centers").orderBy("cluster_id").collect()
    return SegmentModel({f: scaling[f]["median"] for f in seg.FEATURES},
                        {f: (scaling[f]["mean"], scaling[f]["deviation"]) for f in seg.FEATURES},
                        [list(r["center"]) for r in centers], spark.read.parquet(f"{path}/clusters"))


def stored_fit(features: DataFrame, model: SegmentModel) -> tuple[int, float, int]:
    """Customers, their squared distance to the nearest stored center, and how many changed their cluster.

    Customers that the model has not seen count in the first two only.
    """
    then = model.clusters.select("user_id", F.col("cluster_id").alias("_then"))
    now = seg.nearest_center(seg.Z_COLUMNS, model.centers)
    row = features.join(then, "user_id", "left").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(seg.least_distance(seg.Z_COLUMNS, model.centers)).alias("cost"),
        F.count_if(now != F.col("_then")).alias("moved")).first()
    return row["customers"], float(row["cost"] or 0.0), row["moved"]


def refit_cost(features: DataFrame, model: SegmentModel, stored_cost: float, seed: int = 42, n_init: int = 10) -> float:
    """Cost of a new fit with as many clusters, which is never above that of the stored centers."""
    return seg.least_cost(features, model.centers, stored_cost, seed, n_init)
