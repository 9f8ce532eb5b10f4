"""How outstanding principal moves from month to month, and what young vintages may still lose."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditscope.functions.arith import pct
from creditscope.functions.dates import months_between_months, vintage_month
from creditscope.operators.instalments import cents

FLOWS = ["disbursed", "collected_principal", "charged_off", "balance_change"]


def loan_flows(snapshots: DataFrame, repayments: DataFrame) -> DataFrame:
    """``(loan_id, month, *FLOWS, unexplained)`` in cents: what changed a loan's principal, for months with a change.

    A balance is carried forward by storing only its changes: each snapshot with
    a balance against the one before it in its history.  Repayments count for
    loans with a snapshot, whoever paid.  Changes before the first disbursal month
    belong to that month; those after the latest snapshot are left out.
    """
    history = Window.partitionBy("loan_id", "user_id").orderBy("limit_month")
    balance = F.when(F.col("capital_balance").isNotNull(), cents("capital_balance"))
    before = F.last(balance, ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, -1))
    zero = F.lit(0).cast("long")
    known = snapshots.withColumn("change", F.coalesce(balance - F.coalesce(before, zero), zero))
    own = known.select("loan_id", F.lit(True).alias("known"), vintage_month("limit_month").alias("month"),
                       cents("charge_off").alias("charged_off"), F.col("change").alias("balance_change"))
    lent = known.filter("snapshot_number = 1").select("loan_id", vintage_month("disbursed_date").alias("month"),
                                                      cents("funded_amount").alias("disbursed"))
    paid = repayments.select("loan_id", vintage_month("repayment_date").alias("month"), cents("paid_principal").alias("collected_principal"))
    span = snapshots.agg(vintage_month(F.min("disbursed_date")).alias("first"), vintage_month(F.max("limit_month")).alias("last"))
    total = lambda c: F.coalesce(F.sum(c), zero).alias(c)
    flows = (own.unionByName(lent, True).unionByName(paid, True).groupBy("loan_id", "month").agg(F.max("known").alias("known"), *map(total, FLOWS))
             .withColumn("known", F.max("known").over(Window.partitionBy("loan_id"))).filter("known")
             .join(F.broadcast(span), F.col("month") <= F.col("last")))     # one row
    early = F.col("month") < F.col("first")
    return (flows.filter(~early | (F.col("balance_change") != 0))
            .select("loan_id", F.greatest("month", "first").alias("month"),
                    *[F.when(early, zero).otherwise(F.col(c)).alias(c) for c in FLOWS[:3]], "balance_change")
            .groupBy("loan_id", "month").agg(*map(total, FLOWS))
            .withColumn("unexplained", F.expr("balance_change - disbursed + collected_principal + charged_off")))


def balance_rollforward(flows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per calendar month, without gaps, from the first disbursal to the latest snapshot.

    ``unexplained`` is the closing balance less what the opening balance, lending,
    collections and charge-offs lead to expect.
    """
    months = snapshots.agg(F.explode(F.sequence(vintage_month(F.min("disbursed_date")), vintage_month(F.max("limit_month")),
                                                F.expr("interval 1 month"))).alias("month"))
    sums = flows.groupBy("month").agg(*[F.sum(c).alias(c) for c in [*FLOWS, "unexplained"]])
    order = Window.orderBy("month")                                        # a row for each month
    known = months.join(sums, "month", "left").fillna(0)
    closing = F.sum("balance_change").over(order)
    money = lambda value, name: (value / 100).alias(name)
    return known.select("month", money(closing - F.col("balance_change"), "opening_balance"),
                        *[money(F.col(c), c) for c in FLOWS[:3]], money(closing, "closing_balance"),
                        money(F.col("unexplained"), "unexplained"))


def vintage_loss_forecast(snapshots: DataFrame) -> DataFrame:
    """Charge-offs of each vintage, carried forward to the age of the oldest one.

    The rate at an age is pooled over the vintages that have reached it.  A
    vintage takes the rates of the ages it hasn't reached yet, so the forecast of
    the oldest equals what was observed.
    """
    history = Window.partitionBy("loan_id", "user_id").orderBy("limit_month")
    rows = snapshots.select(vintage_month(F.first("disbursed_date").over(history)).alias("vintage_month"), "limit_month", "charge_off",
                            F.when(F.col("snapshot_number") == 1, F.col("funded_amount")).alias("funded"))
    ages = (rows.groupBy("vintage_month", "limit_month").agg(F.sum("funded").alias("funded"), F.sum("charge_off").alias("lost"))
            .withColumn("latest", F.max("limit_month").over(Window.partitionBy())))      # a row for each vintage and month
    vintages = (ages.groupBy("vintage_month", months_between_months("latest", "vintage_month").alias("observed_months"))
                .agg(F.coalesce(F.sum("funded"), F.lit(0.0)).alias("total_funded"),
                     F.coalesce(F.sum("lost"), F.lit(0.0)).alias("observed_charge_off")))
    lost = ages.groupBy("vintage_month", F.greatest(months_between_months("limit_month", "vintage_month"), F.lit(0)).alias("age")).agg(
        F.sum("lost").alias("lost"))
    reached = vintages.filter("observed_months >= 0").select("vintage_month", "total_funded", F.explode(F.sequence(F.lit(0), "observed_months")).alias("age"))
    rates = (reached.join(lost, ["vintage_month", "age"], "left").groupBy("age")
             .agg(F.coalesce(F.try_divide(F.sum("lost"), F.sum("total_funded")), F.lit(0.0)).alias("rate")))
    later = Window.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = rates.unionByName(rates.agg(F.lit(-1).alias("age"), F.lit(0.0).alias("rate"))).select(
        F.col("age").alias("reached"), F.coalesce(F.sum("rate").over(later), F.lit(0.0)).alias("rates_ahead"))
    forecast = F.col("observed_charge_off") + F.col("total_funded") * F.coalesce("rates_ahead", F.lit(0.0))
    return (vintages.join(ahead, F.greatest("observed_months", F.lit(-1)) == F.col("reached"), "left")
            .select("vintage_month", "observed_months", "total_funded", "observed_charge_off",
                    pct("observed_charge_off", "total_funded").alias("observed_loss_rate"),
                    forecast.alias("forecast_charge_off"), pct(forecast, "total_funded").alias("forecast_loss_rate")))
