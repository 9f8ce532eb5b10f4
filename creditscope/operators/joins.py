"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds at least this share of the rows; at most 1/share keys can be hot,
# which bounds every broadcast and every replicated dimension row below.
DEFAULT_HOT_SHARE = 0.01
DEFAULT_SALTS = 32


def hot_keys(rows: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Keys holding at least ``hot_share`` of ``rows`` (so at most ``1 / hot_share`` keys).

    One partial aggregation over the key column only; the total row count is
    a scalar subquery, so the plan stays lazy and nothing is collected.
    """
    keyed = rows.select(key)
    total = keyed.agg(F.count(F.lit(1)).alias("_total"))
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") >= total.scalar() * F.lit(hot_share)).select(key)


def salted_join(fact: DataFrame, dim: DataFrame, key: str, hot: DataFrame, spread_by: str,
                how: str = "left", salts: int = DEFAULT_SALTS) -> DataFrame:
    """Join a fact table to a dimension unique on ``key``, spreading hot keys over ``salts`` tasks.

    Fact rows of a hot key get a salt from a hash of ``spread_by``; the hot
    keys' dimension rows are replicated once per salt (at most
    ``salts / hot_share`` extra rows).  Cold keys keep salt 0.  One shuffle
    join on (key, salt) results, with no partition holding a whole hot key.
    ``hot`` is any small set of keys (for example from ``hot_keys``): it only
    routes rows, so the result equals ``fact.join(dim, key, how)`` whatever it holds.
    """
    flag = F.broadcast(hot.select(key).distinct().withColumn("_hot", F.lit(True)))
    f = (fact.join(flag, key, "left")
         .withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(spread_by), F.lit(salts)))
                     .otherwise(F.lit(0)).cast("int"))
         .drop("_hot"))
    d = (dim.join(flag, key, "left")
         .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.when(F.col("_hot"), F.lit(salts - 1))
                                                   .otherwise(F.lit(0)))))
         .drop("_hot"))
    return f.join(d, [key, "_salt"], how).drop("_salt")
