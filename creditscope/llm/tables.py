"""Table access shared by the corpus operators: reading, storing, numbering rows and size-checked joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditscope.session import new_output_dir, work_root

#: A table is broadcast only when its counted rows stay within this bound (slim rows, about 50 bytes in memory).
BROADCAST_ROWS = 1_000_000

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: later steps read the files, also after executors are lost.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's checkpoint folder (for slim tables)."""
    work_root(df.sparkSession)  # a checkpoint folder must exist
    return df.checkpoint()


def small_side(df: DataFrame, rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its counted ``rows`` are within ``limit``; else as it is, for a shuffle join."""
    return F.broadcast(df) if rows <= limit else df


def without(documents: DataFrame, dropped: DataFrame, same: Column) -> DataFrame:
    """``documents`` but those that ``dropped`` has a row for; columns as they are.

    The condition ``same`` names the columns of ``dropped`` with ``dropped_`` before them.
    """
    dropped = checkpointed(dropped.toDF(*[f"dropped_{c}" for c in dropped.columns]))
    return documents.join(small_side(dropped, dropped.count()), same, "left_anti")


def running_total(df: DataFrame, order_by: Sequence[str | Column], out: str, weight: str | None = None) -> DataFrame:
    """``df`` with the total weight of all rows that sort before each row (weight 1: its row number from 0).

    Rows are range-sorted over the cluster and stored; only one total per
    partition is added up in one place.  ``order_by`` should be a total order,
    so that no value fills a partition and the numbers are reproducible.
    """
    ordered = stored(df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
                     .withColumn("_sort_id", F.monotonically_increasing_id()), "sorted")
    ordered = ordered.withColumn("_sort_part", F.shiftright("_sort_id", _INDEX_BITS))
    amount = F.col(weight) if weight else F.lit(1)
    totals = ordered.groupBy("_sort_part").agg(F.sum(amount).alias("_sort_n"))
    before = Window.orderBy("_sort_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_sort_part", F.coalesce(F.sum("_sort_n").over(before), F.lit(0)).alias("_sort_start"))
    placed = ordered.join(F.broadcast(starts), "_sort_part")
    if weight:
        earlier = Window.partitionBy("_sort_part").orderBy("_sort_id").rowsBetween(Window.unboundedPreceding, -1)
        inside = F.coalesce(F.sum(weight).over(earlier), F.lit(0))
    else:
        inside = F.col("_sort_id").bitwiseAND((1 << _INDEX_BITS) - 1)
    return placed.withColumn(out, (F.col("_sort_start") + inside).cast("long")).drop("_sort_id", "_sort_part", "_sort_start")
