"""Staging: type, clean and deduplicate the raw deliveries.

Loan-keyed relations are hash-partitioned on ``loan_id`` once, here.  Every
later window (per loan and user), collapse (loan grain) and join to loan-keyed
totals is satisfied by that partitioning, so the snapshot table crosses the
network only once on its way to the loan ledger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditscope.functions.dates import iso_date_lenient, utc_day
from creditscope.functions.keys import snapshot_key
from creditscope.functions.text import id_text, strip_blanks, whole_number

CUSTOMER_COLUMNS = ["user_id", "city", "state", "acquisition_date", "acquisition_channel", "risk_band", "cac_amount"]

SNAPSHOT_COLUMNS = [
    "loan_id", "user_id", "disbursed_date", "limit_month", "delinquency_status", "requested_amount",
    "capital_balance", "interest_rate", "charge_off", "cogs_total_cost", "original_schedule",
    "loan_term_months", "funded_amount", "last_positive_capital_balance", "last_delinquency_status",
    "is_latest_snapshot", "snapshot_number", "_unique_id",
]
SNAPSHOT_KEY = ["loan_id", "user_id", "limit_month"]
SNAPSHOT_HISTORY = ["funded_amount", "last_positive_capital_balance", "last_delinquency_status",
                    "is_latest_snapshot", "snapshot_number"]

REPAYMENT_COLUMNS = [
    "repayment_id", "loan_id", "user_id", "repayment_timestamp", "repayment_date", "total_paid_amount",
    "paid_principal", "paid_interest", "paid_fees", "paid_penalties", "tax_on_fees", "tax_on_interest",
    "tax_on_penalty",
]


# --------------------------------------------------------------------------- customers

def keyed(typed: DataFrame, key: str = "loan_id") -> DataFrame:
    """Rows with a present join key (always true for delivered loans).

    Stated once below the shuffle so that every branch reading the staged
    table shares one identical exchange: otherwise the optimizer infers this
    filter for some branches only and the shuffle can no longer be reused.
    """
    present = typed.filter(F.col(key).isNotNull())
    # A non-nullable key column carries the guarantee in the schema, so no branch re-infers the filter.
    return present.withColumn(key, F.coalesce(F.col(key), F.lit("")))


def type_customers(raw: DataFrame) -> DataFrame:
    """Typed borrower rows (row for row); extra columns such as ``updated_at`` are kept."""
    extra = [c for c in raw.columns if c not in
             ("user_id", "city", "state", "acquisition_date", "channel", "risk_band_production", "acquisition_cost")]
    return raw.select(
        id_text("user_id").alias("user_id"),
        strip_blanks("city").alias("city"),
        strip_blanks("state").alias("state"),
        iso_date_lenient("acquisition_date").alias("acquisition_date"),
        strip_blanks("channel").alias("acquisition_channel"),
        F.col("risk_band_production").cast("string").alias("risk_band"),
        F.coalesce(F.col("acquisition_cost").try_cast("double"), F.lit(0.0)).alias("cac_amount"),
        *extra,
    )


def stage_customers(raw_borrowers: DataFrame) -> DataFrame:
    """The typed customer dimension: one row per delivered borrower row."""
    return type_customers(raw_borrowers).select(*CUSTOMER_COLUMNS)


def latest_customer_versions(typed_updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reduce a typed change feed to one accepted version per user.

    Exact repeats count once.  Per ``(user_id, updated_at)`` a single distinct
    version is accepted; several differing versions at one time are a conflict
    and that time is skipped, so the user keeps the state before it.  Returns
    ``(accepted, conflicts)``; accepted has ``CUSTOMER_COLUMNS`` + ``updated_at``.
    All steps are keyed on ``user_id`` and aggregate partially before shuffling.
    """
    versions = typed_updates.select(*CUSTOMER_COLUMNS, "updated_at").dropDuplicates()
    per_time = (versions.groupBy("user_id", "updated_at")
                .agg(F.count(F.lit(1)).alias("versions"),
                     F.min(F.struct(*[c for c in CUSTOMER_COLUMNS if c != "user_id"])).alias("v")))
    conflicts = per_time.filter(F.col("versions") > 1).select("user_id", "updated_at", "versions")
    accepted = (per_time.filter(F.col("versions") == 1)
                .groupBy("user_id")
                .agg(F.max_by("v", "updated_at").alias("v"), F.max("updated_at").alias("updated_at"))
                .select("user_id", *[F.col(f"v.{c}").alias(c) for c in CUSTOMER_COLUMNS if c != "user_id"],
                        "updated_at"))
    return accepted, conflicts


def upsert(target: DataFrame, updates: DataFrame, keys: list[str], null_safe: bool = True) -> DataFrame:
    """Replace matched rows and insert new ones; nothing is deleted.

    Both sides must hold at most one row per key.  One full outer join on the
    keys: each side is read and shuffled at most once, and a row takes the
    update's values wherever an update exists.  Keys match null-safely unless
    ``null_safe`` is off for keys that are never NULL; plain equality lets an
    update side already partitioned on the key keep its partitioning.
    """
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in cols])
    u = updates.select(*[F.col(c).alias(f"_u_{c}") for c in cols], F.lit(True).alias("_u_present"))
    if null_safe:
        cond = [F.col(f"_t_{k}").eqNullSafe(F.col(f"_u_{k}")) for k in keys]
    else:
        cond = [F.col(f"_t_{k}") == F.col(f"_u_{k}") for k in keys]
    present = F.coalesce(F.col("_u_present"), F.lit(False))
    return (t.join(u, cond, "full")
            .select(*[F.when(present, F.col(f"_u_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in cols]))


def replace_groups(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Replace every target row of a key present in ``updates`` by that key's update rows.

    For merges on a key coarser than the rows (all payers of a loan, all
    instalments of a loan).  Anti join plus union; no rows are paired.
    """
    return target.join(updates.select(*keys).distinct(), keys, "left_anti").unionByName(
        updates.select(*target.columns))


def borrower_upsert(staged: DataFrame, raw_updates: DataFrame) -> DataFrame:
    """Apply the borrower change feed to the staged dimension (see ``latest_customer_versions``)."""
    accepted, _ = latest_customer_versions(type_customers(raw_updates))
    # User ids are never NULL in the borrower tables.
    return upsert(staged.select(*CUSTOMER_COLUMNS), accepted.select(*CUSTOMER_COLUMNS), ["user_id"], null_safe=False)


def borrower_upsert_counts(staged: DataFrame, raw_updates: DataFrame) -> dict[str, int]:
    """Inserted, replaced and quarantined user counts of a borrower upsert (three bounded counts)."""
    accepted, conflicts = latest_customer_versions(type_customers(raw_updates))
    known = staged.select("user_id").distinct().withColumn("_known", F.lit(True))
    tagged = accepted.select("user_id").join(known, "user_id", "left")
    row = tagged.agg(F.count_if(F.col("_known").isNull()).alias("inserted"),
                     F.count_if(F.col("_known")).alias("replaced")).first()
    quarantined = conflicts.select("user_id").distinct().count()
    return {"inserted": row["inserted"], "replaced": row["replaced"], "quarantined": quarantined}


# --------------------------------------------------------------------------- snapshots

def type_snapshots(raw: DataFrame) -> DataFrame:
    """Typed snapshot rows as delivered (one per raw row), keeping ``loaded_at``."""
    return raw.select(
        id_text("loan_id").alias("loan_id"),
        id_text("user_id").alias("user_id"),
        F.col("disbursed_date").cast("date").alias("disbursed_date"),
        F.col("limit_month").cast("date").alias("limit_month"),
        strip_blanks("delinquency_status").alias("delinquency_status"),
        F.col("requested_amount").try_cast("double").alias("requested_amount"),
        F.col("founded_amount").try_cast("double").alias("founded_amount"),
        F.col("capital_balance").try_cast("double").alias("capital_balance"),
        F.col("interest_rate").try_cast("double").alias("interest_rate"),
        F.coalesce(F.col("charge_off").try_cast("double"), F.lit(0.0)).alias("charge_off"),
        F.coalesce(F.col("cogs_total_cost").try_cast("double"), F.lit(0.0)).alias("cogs_total_cost"),
        F.col("original_schedule").cast("string").alias("original_schedule"),
        whole_number(F.col("term").cast("string")).alias("loan_term_months"),
        F.col("loaded_at"),
    )


# Tie-break among differing versions delivered at the same time: a fixed order on the content, so the
# kept version is reproducible (the conflict itself is reported by ``conflicting_snapshot_versions``).
VERSION_TIEBREAK = ("capital_balance", "delinquency_status", "founded_amount", "requested_amount", "interest_rate",
                    "charge_off", "cogs_total_cost", "loan_term_months", "disbursed_date", "original_schedule")


def _version_order(columns: Sequence[str]):
    return [F.col(c).desc_nulls_last() for c in ("loaded_at", *VERSION_TIEBREAK) if c in columns]


def latest_snapshot_versions(typed: DataFrame) -> DataFrame:
    """One typed row per (loan_id, user_id, limit_month): the latest delivery."""
    w = Window.partitionBy(*SNAPSHOT_KEY).orderBy(*_version_order(typed.columns))
    return (typed.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def add_snapshot_history(latest: DataFrame) -> DataFrame:
    """History columns per (loan_id, user_id) ordered by month, plus the row key.

    One sort serves all five columns: recency is derived from the position and
    the history size instead of a second, descending sort.
    """
    w = Window.partitionBy("loan_id", "user_id").orderBy("limit_month")
    full = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pos = F.row_number().over(w)
    positive = F.when(F.col("capital_balance") > 0, F.col("capital_balance"))
    return latest.withColumns({
        "funded_amount": F.first("founded_amount", ignorenulls=True).over(full),
        "last_positive_capital_balance": F.last(positive, ignorenulls=True).over(full),
        "last_delinquency_status": F.last("delinquency_status", ignorenulls=True).over(full),
        "snapshot_number": pos.cast("bigint"),
        "is_latest_snapshot": (F.count(F.lit(1)).over(full) - pos + 1).cast("bigint"),
        "_unique_id": snapshot_key("loan_id", "user_id", "limit_month"),
    })


def stage_snapshots(raw: DataFrame, keep_loaded_at: bool = False, schedules: bool = True) -> DataFrame:
    """Typed, deduplicated snapshots with per-loan history columns and ``_unique_id``.

    The latest delivery of each (loan, user, month) wins.  Rows are
    hash-partitioned on ``loan_id`` so that deduplication, history windows and
    all loan-grain steps downstream reuse one exchange.  Without ``schedules``
    the schedule text, by far the widest column, is neither read nor returned;
    it is the last tie-break, so all other columns are the same.
    """
    typed = keyed(type_snapshots(raw))
    if not schedules:
        typed = typed.drop("original_schedule")
    typed = typed.repartition("loan_id")
    staged = add_snapshot_history(latest_snapshot_versions(typed))
    cols = [c for c in SNAPSHOT_COLUMNS if c in staged.columns] + (["loaded_at"] if keep_loaded_at else [])
    return staged.select(*cols)


def conflicting_snapshot_versions(raw: DataFrame) -> DataFrame:
    """Keys whose latest delivery time carries differing versions (any one was kept)."""
    typed = type_snapshots(raw)
    value_cols = [c for c in typed.columns if c not in SNAPSHOT_KEY + ["loaded_at"]]
    digest = F.sha2(F.to_json(F.struct(*value_cols)), 256)
    at_time = (typed.filter("loaded_at is not null").select(*SNAPSHOT_KEY, "loaded_at", digest.alias("_v")).distinct()
               .groupBy(*SNAPSHOT_KEY, "loaded_at").agg(F.count(F.lit(1)).alias("versions")))
    return (at_time.groupBy(*SNAPSHOT_KEY).agg(F.max(F.struct("loaded_at", "versions")).alias("latest"))
            .select(*SNAPSHOT_KEY, "latest.*").filter(F.col("versions") > 1))


# --------------------------------------------------------------------------- repayments

def type_repayments(raw: DataFrame) -> DataFrame:
    """Typed repayment rows as delivered (one per raw row), keeping ``loaded_at``."""
    def amt(c: str):
        return F.col(c).try_cast("double")
    return raw.select(
        id_text("repayment_transaction_id").alias("repayment_id"),
        id_text("loan_id").alias("loan_id"),
        id_text("user_id").alias("user_id"),
        F.col("event_date").cast("timestamp").alias("repayment_timestamp"),
        utc_day(F.col("event_date").cast("timestamp")).alias("repayment_date"),
        amt("amount_trans").alias("total_paid_amount"),
        amt("principalamount_trans").alias("paid_principal"),
        amt("interestamount_trans").alias("paid_interest"),
        amt("feesamount_trans").alias("paid_fees"),
        amt("penaltyamount_trans").alias("paid_penalties"),
        amt("taxonfeesamount_trans").alias("tax_on_fees"),
        amt("taxoninterestamount_trans").alias("tax_on_interest"),
        amt("taxonpenaltyamount_trans").alias("tax_on_penalty"),
        F.col("loaded_at"),
    )


def stage_repayments(raw: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """One typed row per transaction id (repeated deliveries are identical copies).

    Copies share their loan, so rows are hash-partitioned on ``loan_id`` and
    deduplicated on (loan_id, repayment_id) inside that partitioning: the
    same exchange then serves the per-loan totals.
    """
    typed = keyed(type_repayments(raw)).repartition("loan_id")
    cols = REPAYMENT_COLUMNS + (["loaded_at"] if keep_loaded_at else [])
    return typed.dropDuplicates(["loan_id", "repayment_id"]).select(*cols)
