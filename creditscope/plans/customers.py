"""Jobs for the behavioural basis, customer profiles and customer segmentation."""

from __future__ import annotations

import calendar
import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.operators import behavioural, revalidation, schedules, segmentation
from creditscope.operators.joins import salted_join
from creditscope.plans.book import LoanBook, RawFrames
from creditscope.session import new_output_dir
from creditscope.sources.files import write_csv
from creditscope.sources.raw import RawTables

log = logging.getLogger(__name__)

SEGMENTATION_COLUMNS = ["user_id", "loan_count", "total_funded", "loss_rate", "net_margin_rate", "worst_risk_band",
                        "primary_risk_segment", "net_margin", "cluster_id", "cluster_label"]


class CustomerBook:
    """Behavioural loans, profiles, features and segments of one raw folder, lazily."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None, k: int = 4, seed: int = 42, n_init: int = 10,
                 raw: RawFrames | None = None, schedule_totals: DataFrame | None = None):
        self.book = LoanBook(spark, data_dir, raw, schedule_totals)
        self.k, self.seed, self.n_init = k, seed, n_init
        self._segmented = None
        self._features = None
        self._profiles = None

    @property
    def behavioural_loans(self) -> DataFrame:
        return behavioural.behavioural_loans(self.book.enriched_loans)

    @property
    def profiles(self) -> DataFrame:
        return behavioural.customer_profiles(self.behavioural_loans)

    @property
    def stored_profiles(self) -> DataFrame:
        """Profiles checkpointed once: the segmentation steps read them several times."""
        if self._profiles is None:
            self._profiles = self.profiles.checkpoint(eager=True)
        return self._profiles

    @property
    def features(self) -> DataFrame:
        if self._features is None:
            self._features = segmentation.clustering_features(self.stored_profiles).checkpoint(eager=True)
        return self._features

    @property
    def segmented(self) -> DataFrame:
        """Profiles with cluster id and label; the assignment is computed once per book."""
        if self._segmented is None:
            profiles = self.stored_profiles
            model_path = f"{new_output_dir(profiles.sparkSession, 'customer_clusters')}/model"
            clusters = segmentation.assign_clusters(self.features, profiles, k=self.k, seed=self.seed,
                                                    n_init=self.n_init, model_path=model_path).checkpoint(eager=True)
            self._segmented = segmentation.segment_profiles(profiles, clusters)
        return self._segmented


def behavioural_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q1-2025 loans on the behavioural basis."""
    return CustomerBook(spark, data_dir).behavioural_loans


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime customer profiles."""
    return CustomerBook(spark, data_dir).profiles


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with more than one loan."""
    return behavioural.repeat_customers(CustomerBook(spark, data_dir).profiles)


def portfolio_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behavioural headline totals."""
    return behavioural.portfolio_snapshot(CustomerBook(spark, data_dir).behavioural_loans)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behavioural performance per risk segment."""
    return behavioural.segment_summary(CustomerBook(spark, data_dir).behavioural_loans)


def basis_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger against behavioural charge-offs and margins per vintage."""
    return behavioural.basis_reconciliation(LoanBook(spark, data_dir).enriched_loans)


def profitable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profitable and loss-making customer shares per worst band."""
    return behavioural.profitable_share(CustomerBook(spark, data_dir).profiles)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of the clustering features."""
    return segmentation.feature_medians_approx(CustomerBook(spark, data_dir).profiles)


def clustering_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized feature matrix."""
    return CustomerBook(spark, data_dir).features


def weighted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-weighted feature matrix."""
    return segmentation.weight_features(CustomerBook(spark, data_dir).features)


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 2..7."""
    return segmentation.elbow_curve(CustomerBook(spark, data_dir).features)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four k-means clusters per customer."""
    return CustomerBook(spark, data_dir).segmented.select("user_id", "cluster_id")


def cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business label per cluster."""
    cb = CustomerBook(spark, data_dir)
    seg = cb.segmented
    return segmentation.label_clusters(seg.drop("cluster_label").drop("cluster_id"),
                                       seg.select("user_id", "cluster_id"))


def segment_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      with_elbow: bool = True) -> tuple[DataFrame, DataFrame | None, str]:
    """Full segmentation run: profiles, elbow curve, clusters, labels and two CSV exports.

    Returns ``(segmented profiles, elbow curve, output folder)``.  The folder
    holds ``profiles_csv`` and ``tagged_loans_csv`` (headed CSV) and
    ``elbow`` (Parquet).
    """
    cb = CustomerBook(spark, data_dir)
    missing = behavioural.missing_required_columns(cb.book.enriched_loans)
    if missing:
        log.warning("segmentation: required columns missing: %s", ", ".join(missing))
    out_dir = out_dir or new_output_dir(spark, "customer_segmentation")
    elbow = None
    if with_elbow:
        elbow = segmentation.elbow_curve(cb.features)
        elbow.write.mode("overwrite").parquet(f"{out_dir}/elbow")
    seg = cb.segmented
    write_csv(seg, f"{out_dir}/profiles_csv")
    tagged = tag_loans(cb.behavioural_loans, seg, cb.book.hot_users)
    write_csv(tagged, f"{out_dir}/tagged_loans_csv")
    return seg, elbow, out_dir


def tag_loans(loans: DataFrame, segmented: DataFrame, hot_users: DataFrame) -> DataFrame:
    """Each behavioural loan with its customer's cluster id and label (NULL without a profile).

    The loans of ``hot_users``, a small set of user ids, are spread over several tasks.
    """
    clusters = segmented.select("user_id", "cluster_id", "cluster_label")
    return salted_join(loans, clusters, "user_id", hot_users, spread_by="loan_id").select(
        *loans.columns, "cluster_id", "cluster_label")


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment Q1-2025 customers end to end and export profiles and tagged loans."""
    seg, _, _ = segment_customers(spark, data_dir)
    return seg.select(*SEGMENTATION_COLUMNS)


REVALIDATION_SCHEMA = ("month_end date, customers bigint, stored_cost double, refit_cost double, cost_ratio double, "
                       "moved_customers bigint")


# Months are independent of each other, and their k-means rounds are many short jobs.
MONTHS_AT_ONCE = 4


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """The last days of all months from the month of ``first`` up to the day ``last``."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    ends = [dt.date(m // 12, m % 12 + 1, calendar.monthrange(m // 12, m % 12 + 1)[1]) for m in months]
    return [day for day in ends if day <= last]


def raw_until(raw: RawTables | RawFrames, day: dt.date) -> RawFrames:
    """Snapshots and repayments with a business date up to ``day`` (UTC), and all borrower rows."""
    after = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    return RawFrames(raw.snapshots.filter(F.col("limit_month") <= F.lit(day)),
                     raw.repayments.filter(F.col("event_date") < F.lit(after)), raw.borrowers, raw.borrower_updates)


def revalidate_clusters(spark: SparkSession, raw: RawTables | RawFrames, base: dt.date, model_dir: str,
                        n_init: int = 10) -> DataFrame:
    """Fit the segments at the month-end ``base`` and hold them against each later month.

    One row per month-end up to the latest snapshot: the cost of the stored
    centers, that of a new fit, their ratio (NULL where the new one is 0) and the
    customers whose nearest stored center changed.  The model stays in the new
    folder ``model_dir`` for later runs (see ``revalidation.read_segments``).
    ``base`` must be the last day of a month.  Without snapshots from then on there are no rows.
    """
    latest = raw.snapshots.agg(F.max("limit_month")).first()[0]
    days = month_ends(base, latest) if latest else []
    if not days:
        return spark.createDataFrame([], REVALIDATION_SCHEMA)
    # Schedules are parsed once for all months.
    totals = schedules.dated_schedule_totals(LoanBook(spark, raw=raw_until(raw, days[-1])).staged_snapshots).checkpoint(eager=True)

    def profiles(day: dt.date) -> DataFrame:
        known = totals.filter(F.col("schedule_month") <= F.lit(day)).drop("schedule_month")
        return CustomerBook(spark, raw=raw_until(raw, day), schedule_totals=known).stored_profiles

    first = profiles(base)
    model = revalidation.fit_segments(first, model_dir, n_init=n_init)

    def held_against(day: dt.date) -> tuple:
        features = model.features(first if day == base else profiles(day)).checkpoint(eager=True)
        customers, stored, moved = revalidation.stored_fit(features, model)
        refit = stored if day == base else revalidation.refit_cost(features, model, stored, n_init=n_init)
        return day, customers, stored, refit, stored / refit if refit else None, moved

    with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
        return spark.createDataFrame(list(pool.map(held_against, days)), REVALIDATION_SCHEMA)


def cluster_revalidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the customer segments of June 2025 still fit how the same customers behave now?"""
    return revalidate_clusters(spark, RawTables(spark, data_dir), dt.date(2025, 6, 30),
                               f"{new_output_dir(spark, 'cluster_revalidation')}/model")


def _segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    return CustomerBook(spark, data_dir).segmented


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.cluster_sizes(_segmented(spark, data_dir))


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.cluster_summary(_segmented(spark, data_dir))


def best_worst_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.best_worst_cluster(segmentation.cluster_summary(_segmented(spark, data_dir)))


def segment_cluster_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.segment_cluster_crosstab(_segmented(spark, data_dir))


def profitable_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.profitable_high_risk(_segmented(spark, data_dir))


def vintage_cluster_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.vintage_cluster_performance(_segmented(spark, data_dir))


def vintage_cluster_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.vintage_cluster_pivot(segmentation.vintage_cluster_performance(_segmented(spark, data_dir)))


def cluster_unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.cluster_unit_economics(segmentation.cluster_summary(_segmented(spark, data_dir)))


def band_cluster_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.band_cluster_composition(_segmented(spark, data_dir))


def cluster_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.cluster_contribution(segmentation.cluster_summary(_segmented(spark, data_dir)))


def risk_return_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.risk_return_points(_segmented(spark, data_dir))


def avoidable_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.avoidable_losses(_segmented(spark, data_dir))


def tagged_loans_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write behavioural loans tagged with clusters as headed CSV and read them back."""
    from creditscope.sources.files import read_csv
    cb = CustomerBook(spark, data_dir)
    tagged = tag_loans(cb.behavioural_loans, cb.segmented, cb.book.hot_users)
    path = f"{new_output_dir(spark, 'tagged_loans_export')}/tagged_loans_csv"
    write_csv(tagged, path)
    back = read_csv(spark, path, schema=tagged.schema)
    return back.select("loan_id", "user_id", "vintage", "funded_amount", "net_margin", "cluster_id",
                       "cluster_label")
