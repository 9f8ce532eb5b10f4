"""Delivery monitoring and portfolio-risk views over staged or raw rows.

All are single distributed aggregations (plus, where a share of a total is
needed, a window over the small aggregated result whose size is bounded by
the status, bucket or month domain).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditscope.functions import rules
from creditscope.functions.arith import pct
from creditscope.functions.dates import iso_date_lenient, months_between_months, utc_day, vintage_month
from creditscope.sources import raw as rawsrc


def utc_text(ts: Column | str) -> Column:
    """ISO-8601 text of a timestamp in UTC (``yyyy-MM-ddTHH:mm:ss.SSSSSS``), whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    ntz = F.convert_timezone(None, F.lit("UTC"), c.cast("timestamp_ntz"))
    return F.date_format(ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def load_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns and business-date range of each raw table (rows counted with repeats)."""
    business = {
        rawsrc.SNAPSHOTS: lambda df: F.col("limit_month"),
        rawsrc.REPAYMENTS: lambda df: utc_day("event_date"),
        rawsrc.BORROWERS: lambda df: iso_date_lenient("acquisition_date"),
        rawsrc.BORROWER_UPDATES: lambda df: utc_day("updated_at"),
    }
    parts = []
    for name, df in tables.items():
        d = business[name](df)
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                            F.lit(len(df.columns)).cast("int").alias("column_count"),
                            F.min(d).alias("min_date"), F.max(d).alias("max_date")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrivals(raw_snapshots: DataFrame, raw_repayments: DataFrame, days: int = 15) -> DataFrame:
    """Rows per (table, arrival day) and how many a business-date lookback of ``days`` misses."""
    def per(name: str, df: DataFrame, business: Column) -> DataFrame:
        arrival = utc_day("loaded_at")
        return (df.select(arrival.alias("arrival_date"), business.alias("b"))
                .groupBy("arrival_date")
                .agg(F.count(F.lit(1)).alias("rows_arrived"),
                     F.count_if(F.col("b") < F.date_sub(F.col("arrival_date"), days)).alias("rows_missed"))
                .select(F.lit(name).alias("table_name"), "arrival_date", "rows_arrived", "rows_missed"))
    out = per(rawsrc.SNAPSHOTS, raw_snapshots, F.col("limit_month")).unionByName(
        per(rawsrc.REPAYMENTS, raw_repayments, utc_day("event_date")))
    return out.withColumn("missed_share", pct("rows_missed", "rows_arrived"))


def _text(c: str, dtype: str) -> Column:
    if dtype == "date":
        return F.date_format(F.col(c), "yyyy-MM-dd")
    if dtype == "timestamp":
        return utc_text(c)
    return F.col(c).cast("string")


def _duplicates(name: str, df: DataFrame, keys: list[str], ignore: tuple[str, ...] = ("loaded_at",)) -> DataFrame:
    types = dict(df.dtypes)
    values = [c for c in df.columns if c not in keys and c not in ignore]
    key_text = F.concat_ws("|", *[_text(k, types[k]) for k in keys])
    # A version is identified by a digest of its values (NULL fields omitted consistently), so only
    # keys and 32-byte digests are shuffled, not the multi-kilobyte schedule texts.
    digest = F.sha2(F.to_json(F.struct(*values)), 256)
    versions = df.groupBy(*keys, digest.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy(*keys)
            .agg(F.sum("_n").alias("deliveries"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("deliveries") > 1)
            .select(F.lit(name).alias("table_name"), key_text.alias("key_text"),
                    F.col("deliveries").cast("bigint").alias("deliveries"),
                    F.col("versions").cast("bigint").alias("versions"),
                    (F.col("versions") > 1).alias("conflicting")))


def duplicate_deliveries(raw_snapshots: DataFrame, raw_repayments: DataFrame,
                         raw_updates: DataFrame) -> DataFrame:
    """Natural keys delivered more than once; ``conflicting`` when their versions differ.

    Versions compare every column except ``loaded_at``, NULL equal to NULL,
    through a SHA-256 digest of the values; rows aggregate per (key, digest)
    first, so replays collapse before the shuffle.
    """
    return (_duplicates(rawsrc.SNAPSHOTS, raw_snapshots, ["loan_id", "user_id", "limit_month"])
            .unionByName(_duplicates(rawsrc.REPAYMENTS, raw_repayments, ["repayment_transaction_id"]))
            .unionByName(_duplicates(rawsrc.BORROWER_UPDATES, raw_updates, ["user_id", "updated_at"], ())))


def snapshot_dpd_codes(staged: DataFrame) -> DataFrame:
    """Delinquency code, NPL flag and portfolio-at-risk bucket of every staged snapshot."""
    dpd = rules.dpd_bucket("delinquency_status")
    return staged.select("_unique_id", "loan_id", "user_id", "limit_month", "delinquency_status",
                         dpd.alias("dpd_bucket"), rules.is_npl("delinquency_status").alias("is_npl"),
                         rules.par_bucket(dpd).alias("par_bucket"))


def delinquency_roll_rates(staged: DataFrame, by_vintage: bool = False) -> DataFrame:
    """Transitions between consecutive snapshots of each loan history, as counts and roll rates.

    The window is keyed on (loan_id, user_id), which the staged table's
    ``loan_id`` partitioning already satisfies: no extra shuffle.  With
    ``by_vintage`` the transitions are also split by origination month.
    """
    w = Window.partitionBy("loan_id", "user_id").orderBy("limit_month")
    status = F.coalesce(F.col("delinquency_status"), F.lit("Unknown"))
    groups = [vintage_month("disbursed_date").alias("vintage_month")] if by_vintage else []
    pairs = (staged.select(*groups, status.alias("from_status"), F.lead(status).over(w).alias("to_status"))
             .filter(F.col("to_status").isNotNull()))
    keys = (["vintage_month"] if by_vintage else []) + ["from_status", "to_status"]
    counts = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("transitions"))
    leaving = F.sum("transitions").over(Window.partitionBy(*keys[:-1]))
    return counts.withColumn("roll_rate", pct("transitions", leaving))


def collections_vs_schedule(schedules: DataFrame, staged_repayments: DataFrame) -> DataFrame:
    """Scheduled against collected principal and interest per calendar month."""
    sched = (schedules.filter(F.col("expected_due_date").isNotNull())
             .groupBy(vintage_month("expected_due_date").alias("month"))
             .agg(F.sum("expected_principal").alias("sp"), F.sum("expected_interest").alias("si")))
    coll = (staged_repayments.groupBy(vintage_month("repayment_date").alias("month"))
            .agg(F.sum("paid_principal").alias("cp"), F.sum("paid_interest").alias("ci")))
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))
    joined = sched.join(coll, "month", "full")
    return (joined.select("month", z("sp").alias("scheduled_principal"), z("si").alias("scheduled_interest"),
                          z("cp").alias("collected_principal"), z("ci").alias("collected_interest"))
            .withColumn("collection_ratio",
                        pct(F.col("collected_principal") + F.col("collected_interest"),
                            F.col("scheduled_principal") + F.col("scheduled_interest"))))


def vintage_loss_curve(staged: DataFrame) -> DataFrame:
    """Cumulative charge-off rate of each vintage by months on book, from month 0 to the last seen."""
    rows = staged.select(vintage_month("disbursed_date").alias("vintage_month"),
                         months_between_months("limit_month", "disbursed_date").alias("mob"),
                         "charge_off",
                         F.when(F.col("snapshot_number") == 1, F.coalesce(F.col("funded_amount"), F.lit(0.0)))
                         .otherwise(F.lit(0.0)).alias("funded_once"))
    per_mob = rows.groupBy("vintage_month", "mob").agg(F.sum("charge_off").alias("co"),
                                                       F.sum("funded_once").alias("funded"))
    per_vintage = per_mob.groupBy("vintage_month").agg(F.sum("funded").alias("vintage_funded"),
                                                       F.max("mob").alias("max_mob"),
                                                       F.min("mob").alias("min_mob"))
    grid = per_vintage.select("vintage_month", "vintage_funded",
                              F.explode(F.sequence(F.least(F.lit(0), F.col("min_mob")),
                                                   F.greatest(F.col("max_mob"), F.lit(0)))).alias("mob"),
                              "max_mob")
    w = (Window.partitionBy("vintage_month").orderBy("mob")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    curve = (grid.join(per_mob.select("vintage_month", "mob", "co"), ["vintage_month", "mob"], "left")
             .withColumn("cumulative_charge_off", F.sum(F.coalesce(F.col("co"), F.lit(0.0))).over(w)))
    return (curve.filter((F.col("mob") >= 0) & (F.col("mob") <= F.col("max_mob")))
            .select("vintage_month", F.col("mob").cast("int").alias("months_on_book"), "cumulative_charge_off",
                    pct("cumulative_charge_off", "vintage_funded").alias("cumulative_loss_rate")))


def par_by_vintage(staged: DataFrame) -> DataFrame:
    """Outstanding balance of each vintage by PAR bucket, from each loan's latest snapshot."""
    latest = staged.filter(F.col("is_latest_snapshot") == 1)
    cells = (latest.groupBy(vintage_month("disbursed_date").alias("vintage_month"),
                            rules.par_bucket(rules.dpd_bucket("delinquency_status")).alias("par_bucket"))
             .agg(F.count(F.lit(1)).alias("loans"),
                  F.sum(F.coalesce(F.col("capital_balance"), F.lit(0.0))).alias("balance")))
    total = F.sum("balance").over(Window.partitionBy("vintage_month"))
    return cells.withColumn("balance_share", pct("balance", total))


def risk_band_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Band changes between two versions of the customer dimension (users in both; NULL as 'null')."""
    b = before.select("user_id", F.col("risk_band").alias("band_before"))
    a = after.select("user_id", F.col("risk_band").alias("band_after"))
    moved = b.join(a, "user_id").filter(~F.col("band_before").eqNullSafe(F.col("band_after")))
    return (moved.groupBy(F.coalesce("band_before", F.lit("null")).alias("band_before"),
                          F.coalesce("band_after", F.lit("null")).alias("band_after"))
            .agg(F.count(F.lit(1)).alias("customers")))


def approx_vintage_customers(staged: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct loans and customers per vintage from mergeable HLL sketches.

    Sketches (about 1% error at ``lg_config_k`` 14, exact-size lists for
    small counts) aggregate partially and merge, so no distinct set is ever
    shuffled; the snapshot count is exact.
    """
    return (staged.groupBy(vintage_month("disbursed_date").alias("vintage_month"))
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("loan_id", lg_config_k)).alias("approx_loans"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("approx_customers")))


def _loan_origins(staged: DataFrame) -> DataFrame:
    """One row per loan: its vintage and funded amount (summed over its borrower histories, NULL as 0)."""
    first = staged.filter(F.col("snapshot_number") == 1)
    return (first.groupBy("loan_id")
            .agg(F.min("disbursed_date").alias("disbursed_date"),
                 F.sum(F.coalesce(F.col("funded_amount"), F.lit(0.0))).alias("funded"))
            .withColumn("vintage_month", vintage_month("disbursed_date")))


def vintage_collection_curve(staged: DataFrame, staged_repayments: DataFrame) -> DataFrame:
    """Cumulative principal and interest collected per vintage by months on book, as a share of funding.

    Repayments join their loan's origin on ``loan_id``; both sides are
    already hash-partitioned on it by staging, so the join adds no shuffle
    of the repayment rows.
    """
    origins = _loan_origins(staged)
    paid = (staged_repayments.join(origins, "loan_id")
            .select("vintage_month",
                    months_between_months("repayment_date", "disbursed_date").alias("mob"),
                    (F.coalesce(F.col("paid_principal"), F.lit(0.0))
                     + F.coalesce(F.col("paid_interest"), F.lit(0.0))).alias("collected")))
    per_mob = paid.groupBy("vintage_month", "mob").agg(F.sum("collected").alias("collected"))
    per_vintage = origins.groupBy("vintage_month").agg(F.sum("funded").alias("vintage_funded"))
    span = per_mob.groupBy("vintage_month").agg(F.max("mob").alias("max_mob"))
    grid = (per_vintage.join(span, "vintage_month")
            .select("vintage_month", "vintage_funded",
                    F.explode(F.sequence(F.lit(0), F.greatest(F.col("max_mob"), F.lit(0)))).alias("mob")))
    w = (Window.partitionBy("vintage_month").orderBy("mob")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = per_mob.filter(F.col("mob") < 0).groupBy("vintage_month").agg(F.sum("collected").alias("before"))
    curve = (grid.join(per_mob, ["vintage_month", "mob"], "left")
             .join(earlier, "vintage_month", "left")
             .withColumn("cumulative_collected",
                         F.sum(F.coalesce(F.col("collected"), F.lit(0.0))).over(w)
                         + F.coalesce(F.col("before"), F.lit(0.0))))
    return curve.select("vintage_month", F.col("mob").cast("int").alias("months_on_book"), "cumulative_collected",
                        pct("cumulative_collected", "vintage_funded").alias("cumulative_collection_rate"))


def early_delinquency(staged: DataFrame, first_months: int = 3, min_dpd: int = 30) -> DataFrame:
    """Per vintage: loan histories 30+ days past due within their first months on book, and their share."""
    dpd = rules.dpd_bucket("delinquency_status")
    mob = months_between_months("limit_month", "disbursed_date")
    flagged = (staged.select("loan_id", "user_id", vintage_month("disbursed_date").alias("vintage_month"),
                             (mob.between(1, first_months) & (dpd >= min_dpd)).alias("early"))
               .groupBy("vintage_month", "loan_id", "user_id")
               .agg(F.max(F.coalesce(F.col("early"), F.lit(False)).cast("int")).alias("early")))
    agg = flagged.groupBy("vintage_month").agg(F.count(F.lit(1)).alias("loans"),
                                               F.sum("early").cast("bigint").alias("early_delinquent"))
    return agg.withColumn("early_delinquency_rate", pct("early_delinquent", "loans"))


def cohort_repeat_borrowing(staged: DataFrame, customers: DataFrame, hot_users: DataFrame | None = None) -> DataFrame:
    """Share of each acquisition cohort that has taken a second loan, by months since acquisition.

    A borrower's second loan is found without ranking loans per borrower:
    the earliest loan comes from one partial aggregation, the earliest later
    loan from a second one after joining the first back (salted for hot
    borrowers), so a borrower with a large share of the book is never one task.
    """
    from creditscope.operators.joins import salted_join
    loans = (staged.filter(F.col("snapshot_number") == 1)
             .select("user_id", "loan_id", "disbursed_date").dropDuplicates(["user_id", "loan_id"]))
    first = loans.groupBy("user_id").agg(F.min(F.struct("disbursed_date", "loan_id")).alias("_first"))
    with_first = (salted_join(loans, first, "user_id", hot_users, spread_by="loan_id", how="inner")
                  if hot_users is not None else loans.join(first, "user_id"))
    second = (with_first.filter(F.struct("disbursed_date", "loan_id") > F.col("_first"))
              .groupBy("user_id").agg(F.min("disbursed_date").alias("second_date")))
    cohort = (customers.filter(F.col("acquisition_date").isNotNull())
              .select("user_id", vintage_month("acquisition_date").alias("cohort_month"))
              .join(second, "user_id", "left")
              .withColumn("m", months_between_months("second_date", "cohort_month")))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers"),
                                               F.max("m").alias("max_m"))
    per_m = (cohort.filter(F.col("m").isNotNull()).groupBy("cohort_month", "m")
             .agg(F.count(F.lit(1)).alias("_n")))
    grid = sizes.select("cohort_month", "customers",
                        F.explode(F.sequence(F.lit(0), F.greatest(F.coalesce(F.col("max_m"), F.lit(0)),
                                                                  F.lit(0)))).alias("months_since_acquisition"))
    early = per_m.filter(F.col("m") < 0).groupBy("cohort_month").agg(F.sum("_n").alias("_before"))
    w = (Window.partitionBy("cohort_month").orderBy("months_since_acquisition")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = (grid.join(per_m.withColumnRenamed("m", "months_since_acquisition"),
                     ["cohort_month", "months_since_acquisition"], "left")
           .join(early, "cohort_month", "left")
           .withColumn("repeat_customers", (F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(w)
                                            + F.coalesce(F.col("_before"), F.lit(0))).cast("bigint")))
    return out.select("cohort_month", F.col("months_since_acquisition").cast("int"), "customers",
                      "repeat_customers", pct("repeat_customers", "customers").alias("repeat_share"))
