"""Raw deliveries from the loan-servicing system.

One Parquet dataset per table inside a folder.  The schemas below are the
delivered types; staging turns them into the typed relations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from creditscope.sources.files import path_exists

SNAPSHOTS = "loan_snapshots"
REPAYMENTS = "repayments"
BORROWERS = "borrowers"
BORROWER_UPDATES = "borrower_updates"

_BORROWER_FIELDS = [
    T.StructField("user_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("acquisition_date", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("risk_band_production", T.StringType()),
    T.StructField("acquisition_cost", T.DoubleType()),
]

RAW_SCHEMAS: dict[str, T.StructType] = {
    SNAPSHOTS: T.StructType([
        T.StructField("loan_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("disbursed_date", T.DateType()),
        T.StructField("limit_month", T.DateType()),
        T.StructField("delinquency_status", T.StringType()),
        T.StructField("requested_amount", T.DoubleType()),
        T.StructField("founded_amount", T.DoubleType()),
        T.StructField("capital_balance", T.DoubleType()),
        T.StructField("interest_rate", T.DoubleType()),
        T.StructField("charge_off", T.DoubleType()),
        T.StructField("cogs_total_cost", T.DoubleType()),
        T.StructField("original_schedule", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    REPAYMENTS: T.StructType([
        T.StructField("repayment_transaction_id", T.LongType()),
        T.StructField("loan_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_date", T.TimestampType()),
        T.StructField("amount_trans", T.DoubleType()),
        T.StructField("principalamount_trans", T.DoubleType()),
        T.StructField("interestamount_trans", T.DoubleType()),
        T.StructField("feesamount_trans", T.DoubleType()),
        T.StructField("penaltyamount_trans", T.DoubleType()),
        T.StructField("taxonfeesamount_trans", T.DoubleType()),
        T.StructField("taxoninterestamount_trans", T.DoubleType()),
        T.StructField("taxonpenaltyamount_trans", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    BORROWERS: T.StructType(list(_BORROWER_FIELDS)),
    BORROWER_UPDATES: T.StructType(list(_BORROWER_FIELDS) + [T.StructField("updated_at", T.TimestampType())]),
}

def table_path(location: str, table: str) -> str:
    """Path of a raw table inside a folder: ``<folder>/<table>.parquet`` or ``<folder>/<table>``."""
    single, folder = (f"{location.rstrip('/')}/{table}{end}" for end in (".parquet", ""))
    spark = SparkSession.getActiveSession()
    if spark is not None and not path_exists(spark, single) and path_exists(spark, folder):
        return folder
    return single


def read_source(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Scan one raw table with its declared schema (column pruning and filters reach the scan)."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(location, table))


class RawTables:
    """The four raw deliveries of one folder, read lazily."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @property
    def snapshots(self) -> DataFrame:
        return read_source(self.spark, self.location, SNAPSHOTS)

    @property
    def repayments(self) -> DataFrame:
        return read_source(self.spark, self.location, REPAYMENTS)

    @property
    def borrowers(self) -> DataFrame:
        return read_source(self.spark, self.location, BORROWERS)

    @property
    def borrower_updates(self) -> DataFrame:
        return read_source(self.spark, self.location, BORROWER_UPDATES)
