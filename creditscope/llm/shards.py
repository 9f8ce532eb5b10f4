"""Reproducible global shuffle of a corpus into shards of equal row counts.

Rows get global numbers in a fixed order; a Feistel permutation of those
numbers, with cycle walking, gives each row its place in the shuffled corpus.
Place ``p`` lies in shard ``p % shards`` at slot ``p // shards``, so anyone who
knows a row's number can compute where it is without reading the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.llm.tables import read_table, running_total

ROUNDS = 3
_LONGEST_WALK = 32


def _permute(number: Column, left: int, right: int, seed: int) -> Column:
    """A permutation of the numbers from 0 to ``left * right - 1``: each half is shifted by a hash of the other."""
    a, b = F.floor(number / F.lit(right)).cast("long"), F.pmod(number, F.lit(right))
    for k in range(ROUNDS):
        a = F.pmod(a + F.pmod(F.xxhash64(b, F.lit(seed), F.lit(2 * k)), F.lit(left)), F.lit(left))
        b = F.pmod(b + F.pmod(F.xxhash64(a, F.lit(seed), F.lit(2 * k + 1)), F.lit(right)), F.lit(right))
    return a * F.lit(right) + b


def shuffled_place(number: Column, total: int, seed: int = 0) -> Column:
    """Place of row ``number`` in a reproducible shuffle of ``total`` rows (a permutation of 0 to ``total - 1``).

    The permuted range exceeds ``total`` by less than its square root.  A row
    that lands beyond ``total`` is permuted again until it lands inside; a walk
    visits no outside place twice, and one longer than 32 steps (which chance
    does not produce) fails instead of returning a wrong place.
    """
    left = max(1, math.isqrt(max(total - 1, 0)) + 1)
    right = max(1, -(-total // left))
    steps = min(left * right - total, _LONGEST_WALK)
    first = _permute(number.cast("long"), left, right, seed)
    if not steps:
        return first
    inside = lambda place: place < F.lit(total)
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), first,
                       lambda place, _: F.when(inside(place), place).otherwise(_permute(place, left, right, seed)),
                       lambda place: F.when(inside(place), place)
                       .otherwise(F.raise_error(F.lit("no place found; choose another seed")).cast("long")))
    return F.when(inside(first), first).otherwise(walk)


def shuffle_into_shards(rows: DataFrame, order_by: Sequence[str], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``row_number``, ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most.  ``order_by`` fixes the row numbers:
    rows equal in all of it may swap places; NULLs sort first.  An empty table
    gives no rows.  Wide columns are better joined on afterwards than carried
    through the sort.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    numbered = running_total(rows, order_by, "row_number")
    place = shuffled_place(F.col("row_number"), numbered.count(), seed)
    return (numbered.withColumn("_place", place)
            .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / F.lit(shards)).cast("long"))
            .drop("_place"))


def write_shards(documents: DataFrame, placed: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write ``documents`` in shard folders below ``path``, each in slot order; ``placed`` says where each row goes."""
    (documents.join(placed.select(key, "shard", "slot"), key)
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.col("text")
    slim = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"))
    placed = shuffle_into_shards(slim, ["doc_id", "size", "text_crc32"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "row_number")
