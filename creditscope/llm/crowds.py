"""Links between documents of crowds: many documents that share keys, so that their pairs must not become rows.

Documents that keys connect form a crowd.  Each has a component already; only
links between components are missing.  Of two documents in different components
one at least is a stray, outside the crowd's largest component.  Strays are
compared with the whole crowd, block by block.  Two components that a block
has linked count as one in it, so a group of copies is settled by few comparisons.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditscope.llm.components import connected_components
from creditscope.llm.tables import checkpointed

BLOCK_DOCUMENTS = 1_000
_FEW = 32   # up to so many strays are compared one by one


def _compare(percent: int):
    """Links of a block of strays with a block of documents, at most one for two components."""
    def run(_, strays: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if strays.num_rows and others.num_rows:
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in strays["shingles"]]
            owner, value = np.repeat(np.arange(len(sets)), [len(x) for x in sets]), np.concatenate(sets)
            order = np.argsort(value)
            owner, value, size, held = owner[order], value[order], strays["n"].to_numpy(), np.array([len(x) for x in sets])
            names, code = np.unique(np.concatenate([strays["component"].to_numpy(), others["component"].to_numpy()]), return_inverse=True)
            label, stray = np.arange(len(names)), code[:len(sets)]
            for shingles, n, own in zip(others["shingles"], others["n"].to_pylist(), code[len(sets):].tolist()):
                own_set = np.frombuffer(shingles.as_buffer(), np.uint64)
                most = np.minimum(held, len(own_set))      # shingles that others have too; only they can be common
                open_ones = np.flatnonzero((label[stray] != label[own]) & ((100 + percent) * most >= percent * (size + n)))
                if not len(open_ones):
                    continue
                if len(open_ones) > _FEW:
                    low, high = np.searchsorted(value, own_set), np.searchsorted(value, own_set, "right")
                    at = np.repeat(high - np.cumsum(high - low), high - low) + np.arange((high - low).sum())
                    common = np.bincount(owner[at], minlength=len(sets))[open_ones]
                else:
                    common = np.array([len(np.intersect1d(sets[k], own_set, True)) for k in open_ones])
                for k in open_ones[(100 + percent) * common >= percent * (size[open_ones] + n)]:
                    if label[stray[k]] != label[own]:
                        found.append((int(names[stray[k]]), int(names[own])))
                        label[label == label[stray[k]]] = label[own]
        return pa.table({c: pa.array([pair[k] for pair in found], pa.int64()) for k, c in enumerate("ab")})
    return run


def links_in_crowds(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of components that documents link which share a key.

    ``members`` has ``key, doc_id, component`` and ``sets`` for each ``doc_id``
    its ``shingles`` (those that other documents have too, at least) and ``n``,
    the number of all.  Documents link when ``percent`` % of all their shingles
    are common.
    """
    heads = members.groupBy("key").agg(F.min("doc_id").alias("head"))
    placed = members.join(heads, "key")
    least = placed.groupBy("doc_id", "component").agg(F.min("head").alias("least"))
    bridges = placed.join(least.select("doc_id", "least"), "doc_id").filter("head != least").select("head", "least").distinct()
    crowds = connected_components(least.select(F.col("doc_id").alias("a"), F.col("least").alias("b"))
                                  .union(bridges))
    docs = checkpointed(least.drop("least").join(crowds.toDF("doc_id", "crowd"), "doc_id"))
    largest = (docs.groupBy("crowd", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("crowd").agg(F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("most")))
    blocks = lambda n: F.ceil(n / F.lit(BLOCK_DOCUMENTS)).cast("int")
    sizes = largest.filter(F.col("all") > F.col("most.n")).select(
        "crowd", F.col("most.component").alias("largest"), blocks(F.col("all")).alias("parts"),
        blocks(F.col("all") - F.col("most.n")).alias("stray_parts"))
    full = docs.join(sizes, "crowd").join(sets.select("doc_id", "n", "shingles"), "doc_id")
    own = lambda parts: F.pmod(F.xxhash64("doc_id"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    columns = ["component", "n", "shingles"]
    strays = full.filter("component != largest").select("crowd", own("stray_parts").alias("i"), every("parts").alias("j"), *columns)
    others = full.select("crowd", every("stray_parts").alias("i"), own("parts").alias("j"), *columns)
    keys = ["crowd", "i", "j"]
    strays = strays.toDF(*strays.columns)   # new names for columns that both sides share
    return strays.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(_compare(percent), "a long, b long")
