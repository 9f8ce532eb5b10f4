"""Streaming versions of the repayment totals, daily collections and loan status.

Sources are file streams over the raw deliveries (new files are picked up
in arrival order, ``maxFilesPerTrigger`` at a time).  Transactions are
deduplicated on their id in state (no watermark: a late row counts however
late it is), then aggregated in update mode into the keyed sink.  Loan
status needs the whole month history of a loan, so its state holds that
history per (loan, user).

At scale the state store should be RocksDB
(``spark.sql.streaming.stateStore.providerClass``) and the checkpoint a
shared folder; both are session settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.functions.dates import utc_day
from creditscope.functions.text import id_text, strip_blanks
from creditscope.session import new_output_dir
from creditscope.sources import raw as rawsrc
from creditscope.streaming.sinks import current_rows, keyed_batch_writer, stream_path

LATE_DAYS = 15


def read_stream(spark: SparkSession, location: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(rawsrc.RAW_SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(location, table))


def repayment_totals_stream(repayments: DataFrame) -> DataFrame:
    """Per-loan totals over distinct transactions (update mode)."""
    distinct = repayments.dropDuplicates(["repayment_transaction_id"])
    return (distinct.groupBy(id_text("loan_id").alias("loan_id"))
            .agg(F.sum("principalamount_trans").alias("total_principal_paid"),
                 F.sum("interestamount_trans").alias("total_interest_paid"),
                 F.sum("amount_trans").alias("total_amount_collected"),
                 F.count(F.lit(1)).alias("count_repayments"),
                 F.max(utc_day("event_date")).alias("last_payment_date")))


def daily_collections_stream(repayments: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per repayment day over distinct transactions, counting late arrivals (update mode)."""
    distinct = repayments.dropDuplicates(["repayment_transaction_id"])
    # Elapsed time, not calendar days: those would follow the session time zone.
    late = F.unix_micros("loaded_at") - F.unix_micros("event_date") > int(late_days) * 86_400_000_000
    return (distinct.groupBy(utc_day("event_date").alias("repayment_date"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.coalesce(F.sum("amount_trans"), F.lit(0.0)).alias("collected"),
                 F.coalesce(F.sum("principalamount_trans"), F.lit(0.0)).alias("principal"),
                 F.coalesce(F.sum("interestamount_trans"), F.lit(0.0)).alias("interest"),
                 F.count_if(late).alias("late_transactions")))


def loan_status_stream(snapshots: DataFrame) -> DataFrame:
    """Latest month, status and balance and the history columns of each (loan, user) (update mode).

    The state of a loan is the set of its delivered month versions.  Of a month the
    latest delivery counts; same-time versions are ordered as staging orders them
    (balance, then status).
    """
    typed = snapshots.select(id_text("loan_id").alias("loan_id"), id_text("user_id").alias("user_id"),
                             F.struct("limit_month", "loaded_at", "capital_balance",
                                      strip_blanks("delinquency_status").alias("delinquency_status")).alias("version"))
    history = (typed.groupBy("loan_id", "user_id").agg(F.collect_set("version").alias("versions"))
               .withColumn("versions", F.sort_array("versions", asc=False)))
    newest_of_month = lambda v, i: (i == 0) | ~v["limit_month"].eqNullSafe(F.get("versions", i - 1)["limit_month"])
    months = history.withColumn("months", F.filter("versions", newest_of_month))
    latest = lambda wanted: F.get(F.filter("months", wanted), F.lit(0))
    return months.select(
        "loan_id", "user_id", *(F.get("months", F.lit(0))[c].alias(c if c != "limit_month" else "latest_month")
                                for c in ("limit_month", "delinquency_status", "capital_balance")),
        latest(lambda v: v["delinquency_status"].isNotNull())["delinquency_status"].alias("last_delinquency_status"),
        latest(lambda v: v["capital_balance"] > 0)["capital_balance"].alias("last_positive_capital_balance"))


def run_to_table(query_df: DataFrame, keys: list[str], out_dir: str) -> str:
    """Run an update-mode stream over everything available into the keyed sink; return the table path."""
    table = f"{out_dir}/table"
    q = (query_df.writeStream.outputMode("update")
         .option("checkpointLocation", f"{out_dir}/checkpoint")
         .foreachBatch(keyed_batch_writer(table))
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    return table


def streaming_repayment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-loan repayment totals kept by a stream over the repayment deliveries."""
    out = new_output_dir(spark, "streaming_repayment_totals")
    table = run_to_table(repayment_totals_stream(read_stream(spark, data_dir, rawsrc.REPAYMENTS)), ["loan_id"], out)
    return current_rows(spark, table, ["loan_id"]).select(
        "loan_id", "total_principal_paid", "total_interest_paid", "total_amount_collected",
        F.col("count_repayments").cast("bigint").alias("count_repayments"), "last_payment_date")


def streaming_daily_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily collections kept by a stream over the repayment deliveries."""
    out = new_output_dir(spark, "streaming_daily_collections")
    table = run_to_table(daily_collections_stream(read_stream(spark, data_dir, rawsrc.REPAYMENTS)),
                         ["repayment_date"], out)
    return current_rows(spark, table, ["repayment_date"]).select(
        "repayment_date", F.col("transactions").cast("bigint").alias("transactions"), "collected", "principal",
        "interest", F.col("late_transactions").cast("bigint").alias("late_transactions"))


def streaming_loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status of every loan history kept by a stream over the snapshot deliveries."""
    out = new_output_dir(spark, "streaming_loan_status")
    table = run_to_table(loan_status_stream(read_stream(spark, data_dir, rawsrc.SNAPSHOTS)),
                         ["loan_id", "user_id"], out)
    return current_rows(spark, table, ["loan_id", "user_id"]).select(
        "loan_id", "user_id", "latest_month", "delinquency_status", "capital_balance", "last_delinquency_status",
        "last_positive_capital_balance")
