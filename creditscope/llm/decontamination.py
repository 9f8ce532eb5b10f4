"""Benchmark decontamination: find documents that contain test items.

A test item is short and may stand anywhere in a long document, so the question
is how much of the item a document contains, not how similar the two are.
Documents are partitioned by size.  Each partition has its own number of MinHash
bins, in proportion to the size of its documents, and a document is represented
by the least shingle hash of each bin.  Items get one such signature for every
partition.  A document that shares a bin's value with an item is a candidate;
the exact share of the item's shingles then decides.

All steps are DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.llm.tables import checkpointed, read_table, small_side, without

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Highest chance that the signatures miss an item with the least containment asked for.
MISS = 1e-6

_KEY = ["doc_id", "text_key"]


def _shingled(texts: DataFrame) -> DataFrame:
    """``texts`` with ``shingles``, the sorted distinct hashes of its word shingles, in place of ``text``.

    A text with fewer than five words has one shingle, its whole sequence; one
    without words has none.  Filter on other columns than the arrays: Spark
    would move such a filter into the loops over words.
    """
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[ \t-\r]+"), lambda w: w != "")
    hashed = texts.withColumn("words", F.transform(words, lambda w: F.xxhash64(w)))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (SHINGLE_WORDS - 1), F.lit(1)))
    runs = F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, SHINGLE_WORDS)))
    return (hashed.withColumn("shingles", F.when(F.size("words") > 0, F.sort_array(F.array_distinct(runs)))
                              .otherwise(F.array().cast("array<long>")))
            .drop("text", "words"))


def _partition(shingles: Column) -> Column:
    """Size partition of a document: the number of bits in its number of shingles."""
    return F.length(F.bin(F.size(shingles))).cast("int")


def bin_bits(least_shared: int, miss: float = MISS) -> int:
    """By how many bits the number of bins exceeds the size of a document.

    With ``x`` hashes per bin, a shared shingle is not its bin's least with a
    chance of at most ``x``.  All of ``least_shared`` fail together with at most
    ``x ** least_shared``.
    """
    return max(1, math.ceil(-math.log2(miss) / least_shared))


def _signature(shingles: str, partition: Column, extra_bits: int) -> Column:
    """The least hash of each bin.  Bins are ranges of hashes, so in sorted order it is the first of its bin."""
    shift = F.greatest(F.lit(0), F.lit(64 - extra_bits) - partition)
    place = lambda h: F.call_function("shiftright", h, shift)
    return F.filter(shingles, lambda h, i: (i == 0) | (place(h) != place(F.get(shingles, i - 1))))


def contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, text_key, item_id, shared, item_shingles, containment)`` for each document and item it contains.

    A document contains an item when it has at least 80% of the item's 5-word
    shingles.  Items without words are contained nowhere, and so are items of
    fewer than five words except in a text that equals them.  Upper case and
    white space don't matter.  ``text_key`` tells texts with the same
    ``doc_id`` (or none) apart; repeated rows give one result.
    """
    items = checkpointed(_shingled(items.select("item_id", "text").filter(F.col("text").rlike(r"[^ \t-\r]"))).distinct())
    n_items, smallest, values = items.agg(F.count(F.lit(1)), F.min(F.size("shingles")), F.sum(F.size("shingles"))).first()
    extra = bin_bits(math.ceil(CONTAINMENT * (smallest or 1)))
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    shingled = _shingled(texts).withColumn("size_class", _partition(F.col("shingles")))
    signed = shingled.select(*_KEY, "size_class", F.explode(_signature("shingles", F.col("size_class"), extra)).alias("value"))
    classes = items.withColumn("size_class", F.explode(F.sequence(F.lit(1), F.lit(32))))
    sought = classes.select("item_id", "size_class", F.explode(_signature("shingles", F.col("size_class"), extra)).alias("value"))
    found = signed.join(small_side(sought, 32 * (values or 0)), ["size_class", "value"])
    candidates = checkpointed(found.groupBy(*_KEY).agg(F.collect_set("item_id").alias("items")))
    return _contained(texts, candidates, items, n_items)


def _contained(texts: DataFrame, candidates: DataFrame, items: DataFrame, n_items: int) -> DataFrame:
    """Of the candidate documents and items, those with enough shared shingles."""
    wanted = small_side(candidates.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "items"),
                        candidates.count())
    suspects = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
    pairs = (_shingled(suspects.drop("_id", "_key")).select(*_KEY, "shingles", F.explode("items").alias("item_id"))
             .join(small_side(items.withColumnRenamed("shingles", "item"), n_items, 100_000), "item_id"))
    return (pairs.select(*_KEY, "item_id", F.size(F.array_intersect("item", "shingles")).alias("shared"),
                         F.size("item").alias("item_shingles"))
            .withColumn("containment", F.col("shared") / F.col("item_shingles"))
            .filter(F.col("containment") >= CONTAINMENT).distinct())


def remove_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no item; columns as they are."""
    found = contaminated(documents, items).select(*_KEY).distinct()
    return without(documents, found, F.col("doc_id").eqNullSafe(F.col("dropped_doc_id"))
                   & (F.xxhash64("text") == F.col("dropped_text_key")))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, over the whole corpus."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
