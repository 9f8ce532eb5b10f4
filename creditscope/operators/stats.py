"""Distributed order statistics.

``exact_medians`` never gathers a column into one task or onto the driver:
values are range-partitioned and sorted across the cluster, each partition
reports only its row count, and the rank of every row follows from those
counts.  Only one row per (partition, column) travels to the join, which is
bounded by the partition count and so is broadcast safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditscope.functions.arith import finite
from creditscope.session import work_root

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def _long_values(df: DataFrame, cols: Sequence[str], tiebreak: str | None) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(i).alias("f"), F.col(c).cast("double").alias("v")) for i, c in enumerate(cols)])
    extra = [F.xxhash64(F.col(tiebreak)).alias("t")] if tiebreak else [F.lit(0).cast("long").alias("t")]
    return (df.select(F.explode(pairs).alias("p"), *extra)
            .select("p.f", "p.v", "t")
            .filter(finite("v")))


def exact_medians(df: DataFrame, cols: Sequence[str], tiebreak: str | None = None) -> DataFrame:
    """Exact median of the finite values of each column: ``(feature, n_values, median)``.

    For an even count the median is the mean of the two middle values; a
    column without finite values gets ``n_values`` 0 and a NULL median.
    ``tiebreak`` (for example the row key) spreads repeated values over
    several range partitions so that a very common value is not one task.
    """
    spark = df.sparkSession
    work_root(spark)  # a checkpoint folder must exist
    ordered = (_long_values(df, cols, tiebreak)
               .repartitionByRange("f", "v", "t")
               .sortWithinPartitions("f", "v", "t")
               .withColumn("_id", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    pos = ordered.select("f", "v", F.shiftright("_id", _INDEX_BITS).alias("part"),
                         F.col("_id").bitwiseAND((1 << _INDEX_BITS) - 1).alias("idx"))
    blocks = pos.groupBy("part", "f").agg(F.count(F.lit(1)).alias("n"), F.min("idx").alias("first_idx"))
    before = Window.partitionBy("f").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (blocks.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .withColumn("total", F.sum("n").over(Window.partitionBy("f"))))
    ranked = (pos.join(F.broadcast(blocks), ["part", "f"])
              .withColumn("rank", F.col("before") + F.col("idx") - F.col("first_idx") + 1))
    lo = F.floor((F.col("total") + 1) / 2)
    hi = F.floor(F.col("total") / 2) + 1
    middle = (ranked.filter((F.col("rank") == lo) | (F.col("rank") == hi))
              .groupBy("f").agg(F.avg("v").alias("median"), F.max("total").alias("n_values")))
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "f int, feature string")
    return (names.join(middle, "f", "left")
            .select("feature", F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"),
                    "median", "f")
            .orderBy("f").drop("f"))


def approx_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate median of the finite values of each column: ``(feature, n_values, approx_median)``.

    ``percentile_approx`` keeps a bounded sketch per partition (rank error
    about ``n / accuracy``); the returned value is always one of the inputs.
    """
    spark = df.sparkSession
    long = _long_values(df, cols, None)
    agg = long.groupBy("f").agg(F.count(F.lit(1)).alias("n_values"),
                                F.percentile_approx("v", 0.5, accuracy).alias("approx_median"))
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "f int, feature string")
    return (names.join(agg, "f", "left")
            .select("feature", F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"),
                    "approx_median", "f")
            .orderBy("f").drop("f"))
