"""Near-duplicate groups by a Hamming join of MinHash signatures, confirmed on full shingle sets.

A document's signature has 96 numbers of 16 bits, each from the least of its 3-word
shingles under another order.  Two signatures agree at a position with a
probability that equals the similarity of the documents.

* The join is a multi-index one.  A signature is cut into 12 chunks of 8 numbers.  If
  two signatures differ in at most 23 places, one chunk at least differs in one place
  or none.  So each chunk gives 8 keys, each without one of its numbers, and any two
  signatures within that distance share a key.
* At the least similarity of 85%, 14 places differ on average.  Pairs with more than 23
  are rare, and also they share a key unless every chunk differs twice: one pair in
  some 400,000 is missed.
* Documents with equal shingle sets are one in the search.  Each document is first
  compared with the one that shares most keys of those that come first at a key; what
  may still link different components is compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.llm.components import connected_components
from creditscope.llm.crowds import links_in_crowds
from creditscope.llm.tables import checkpointed, read_table, small_side, stored, without
from creditscope.llm.words import binary_column, distinct_shingles, mix, slices, words

SHINGLE_WORDS = 3
PERCENT = 85
CHUNKS, CHUNK_NUMBERS = 12, 8
#: Signatures that differ in at most so many places share a key.
SURE_DISTANCE = 2 * CHUNKS - 1
_FACTORS = mix(np.arange(1, CHUNKS * CHUNK_NUMBERS + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of 16-bit numbers for each set ``values[first[i]:first[i + 1]]`` of hashes; no set may be empty."""
    out = np.empty((len(first) - 1, len(_FACTORS)), np.uint16)
    for k, factor in enumerate(_FACTORS if len(out) else ()):
        out[:, k] = mix(np.minimum.reduceat(values * factor, first[:-1])) & np.uint64(0xFFFF)
    return out


def chunk_keys(signed: np.ndarray) -> np.ndarray:
    """The keys of each signature: every chunk without each of its numbers in turn."""
    parts = signed.reshape(len(signed), CHUNKS, CHUNK_NUMBERS).astype(np.uint64)
    place = np.arange(CHUNKS * CHUNK_NUMBERS, dtype=np.uint64).reshape(CHUNKS, CHUNK_NUMBERS)
    spread = mix((place << np.uint64(16)) + parts + np.uint64(1))
    return mix(spread.sum(axis=2, dtype=np.uint64)[:, :, None] - spread + place).reshape(len(signed), -1)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, fingerprint and keys of each text; texts without words have no keys."""
    for batch in batches:
        for part in slices(batch):
            value, first = distinct_shingles(words(part.column("text")), SHINGLE_WORDS)
            n = np.diff(first)
            full = np.flatnonzero(n)
            starts = np.append(first[:-1][full], len(value))
            prints = np.zeros((len(n), 2), np.uint64)
            for k in range(2 if len(full) else 0):
                prints[full, k] = np.add.reduceat(mix(value + np.uint64(k)), starts[:-1])
            keys = np.zeros((len(n), CHUNKS * CHUNK_NUMBERS), np.uint64)
            keys[full] = chunk_keys(signatures(value, starts))
            offsets = np.concatenate([[0], np.cumsum(np.where(n > 0, keys.shape[1], 0))])
            packed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[full].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n), binary_column(prints.ravel(), np.arange(len(n) + 1) * 2),
                                              packed], ["doc_id", "n_shingles", "print", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            value, first = distinct_shingles(words(part.column("text")), SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(first)), binary_column(value, first)],
                                             ["doc_id", "n", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets reach the least similarity."""
    for batch in batches:
        keep = []
        for sets in batch.column("sets"):
            one, two = (np.frombuffer(x, np.uint64) for x in sets.as_py())
            common = len(np.intersect1d(one, two, True))
            keep.append(100 * common >= PERCENT * (len(one) + len(two) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _nearest_heads(placed: DataFrame) -> DataFrame:
    """For each document the pair with the head that shares most keys; the head of a key is its first document."""
    heads = placed.groupBy("key").agg(F.min("doc_id").alias("head"))
    shared = (placed.join(heads, "key").filter("doc_id != head").groupBy("doc_id", "head").agg(F.count(F.lit(1)).alias("shared")))
    return shared.groupBy(F.col("doc_id").alias("b")).agg(F.max(F.struct("shared", "head")).alias("best")).select(F.col("best.head").alias("a"), "b")


def near_copies(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per document.

    Documents link when 85% of their 3-word shingles are common.  ``component_id``
    is the least ``doc_id`` that links lead to, and the document with that id is
    kept.  A text with fewer than three words has its whole sequence as its one
    shingle; one without words (NULL, empty, white space) has none and links to
    nothing.  Rows that repeat a ``doc_id`` are one document that has the links of
    each.  Rows without ``doc_id`` take no part: they are kept, with no component.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(_signed, "doc_id long, n_shingles long, print binary, keys array<long>"), "signatures")
    known = signed.filter("doc_id is not null and n_shingles > 0")
    same = known.groupBy("print").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    copies = checkpointed(known.select("print", "doc_id").join(same.drop("n"), "print").filter("a != doc_id"))
    others = small_side(copies.select("print", "doc_id"), copies.count())
    keyed = known.join(others, ["print", "doc_id"], "left_anti").select("doc_id", F.explode("keys").alias("key"))
    repeated = checkpointed(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key"))
    placed = checkpointed(keyed.join(small_side(repeated, repeated.count()), "key"))

    pairs = checkpointed(_nearest_heads(placed))
    related = checkpointed(placed.select("doc_id").distinct())
    sets = stored(texts.join(small_side(related, related.count()), "doc_id", "left_semi")
                  .mapInArrow(_sets, "doc_id long, n long, shingles binary"), "sets")
    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id"))
    links = checkpointed(sets.join(small_side(sides, 2 * pairs.count()), "doc_id").groupBy("a", "b")
                         .agg(F.collect_list("shingles").alias("sets")).mapInArrow(_similar, "a long, b long"))

    found = connected_components(links).toDF("doc_id", "component")
    members = placed.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    crowded = checkpointed(members.join(mixed.select("key"), "key"))
    every = links.union(links_in_crowds(crowded, sets, PERCENT)).union(copies.select("a", F.col("doc_id").alias("b")))
    components = connected_components(every).toDF("doc_id", "component")
    return (signed.select("doc_id", "n_shingles").join(components, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """The documents that are kept; columns as they are."""
    return without(documents, near_copies(documents).filter("not kept").select("doc_id").distinct(),
                   F.col("doc_id") == F.col("dropped_doc_id"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_copies(read_table(spark, folder, "documents"))
