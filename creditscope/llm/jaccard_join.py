"""Near-duplicate groups: an exact Jaccard join on word shingles with adaptive multi-match prefixes.

Each document is the set of its 5-word shingles.  Two documents link when their
sets have a Jaccard similarity of at least 0.8.  The join works on an order of
all shingles from rare to frequent:

1. Shingles are counted over the whole corpus.  One that a single document has
   can't be shared, so only repeated shingles travel on.
2. Documents with at least 80% common shingles share one among the first
   ``n - ceil(0.8 n) + 1`` of each, and ``m`` shingles among the first
   ``n - ceil(0.8 n) + m``.  Every document picks its own ``m``: a longer prefix
   costs more lookups, but fewer pairs share ``m`` shingles of it.
3. Each document is first compared with one other only: of the first documents
   that have its prefix shingles, the one that shares most of them.  Pairs
   already in one component need no further check; all pairs across components
   that share enough prefix shingles are compared.  Where one shingle would make
   very many pairs, its documents are compared in blocks instead.

Large groups of copies therefore cost a number of comparisons in proportion to
their size, and no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.llm import postings
from creditscope.llm.components import connected_components
from creditscope.llm.crowds import links_in_crowds
from creditscope.llm.tables import checkpointed, read_table, small_side, stored, without
from creditscope.llm.words import distinct_shingles, mix, slices, words

SHINGLE_WORDS = 5
PERCENT = 80
MOST_MATCHES = 6
#: Most pairs of documents that one shingle may bring together; beyond it they are compared in blocks.
CROWD = 10_000
#: Shingles that a task gathers before it passes them on; packing takes several times their size.
GATHERED = postings.HELD // 4


def _least_overlap(n: np.ndarray) -> np.ndarray:
    """Shingles that a set of ``n`` must share with any set it links to."""
    return -(-n * PERCENT // 100)


def _set_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of shingles of each document, and the hash that deals out what is known about it."""
    for batch in batches:
        for part in slices(batch):
            _, first = distinct_shingles(words(part.column("text")), SHINGLE_WORDS)
            place = mix(part.column("doc_id").fill_null(0).to_numpy().astype(np.uint64)) >> np.uint64(32)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(first), pa.int64()),
                                              pa.array(place.astype(np.int64))], ["doc_id", "n_shingles", "place"])


def _entries(ranges: int):
    """The shingles of all documents as packed index entries."""
    def packed(values: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
        value = np.concatenate(values)
        return postings.pack(value, np.concatenate(ids), None, postings.range_of(value, ranges), ranges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, ids, held = [], [], 0
        for batch in batches:
            for part in slices(batch):
                value, first = distinct_shingles(words(part.column("text")), SHINGLE_WORDS)
                values.append(value)
                ids.append(np.repeat(part.column("doc_id").to_numpy(), np.diff(first)))
                held += len(value)
                if held >= GATHERED:
                    yield packed(values, ids)
                    values, ids, held = [], [], 0
        if held:
            yield packed(values, ids)
    return run


def _repeated(ranges: int):
    """Of one range of shingles: those that occur again, with frequency classes, dealt out by document."""
    def run(rows: pa.Table) -> pa.Table:
        value, doc, _ = postings.unpack(rows)
        edge = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1], [True]]))
        count = np.repeat(np.diff(edge), np.diff(edge))
        again = count > 1
        doc = doc[again]
        classes = np.round(4 * np.log2(count[again]))
        return pa.Table.from_batches([postings.pack(value[again], doc, classes, postings.range_of(mix(doc.astype(np.uint64)), ranges), ranges)])
    return run


def _matches_wanted(least: int, n: int, frequency: np.ndarray, single: int) -> int:
    """How many shared prefix shingles to ask for: the number with the lowest estimated cost.

    A prefix costs its lookups and the comparisons that follow.  A document
    found ``m`` times takes up ``m`` of the lookups, so at most ``lookups / m``
    documents are compared, each at the cost of reading a set.
    """
    lookups = np.concatenate([[0.0], np.cumsum(frequency)])
    m = np.arange(1, min(MOST_MATCHES, least) + 1)
    found = lookups[np.maximum(0, n - least + m - single)]
    return int(m[np.argmin(found + found / m * n)])


def _prefixes(sizes: pa.Table, entries: pa.Table) -> pa.Table:
    """Documents that can have links: their repeated shingles, and the prefix with the match number of each place."""
    rows = []
    if entries.num_rows and sizes.num_rows:
        value, doc, code = postings.unpack(entries)
        order = np.argsort(doc, kind="stable")
        value, doc, code = value[order], doc[order], code[order]
        known, where = np.unique(sizes["doc_id"].to_numpy(), return_inverse=True)
        total = np.bincount(where, sizes["n_shingles"].to_numpy()).astype(np.int64)
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
        ids, first, held = np.unique(doc, return_index=True, return_counts=True)
        common = np.add.reduceat(new.astype(np.int64), first) if len(first) else first
        n = total[np.searchsorted(known, ids)] - held + common
        for k in np.flatnonzero(common >= _least_overlap(n)):
            kept = new[first[k]:first[k] + held[k]]
            shingle, frequency = value[first[k]:first[k] + held[k]][kept], code[first[k]:first[k] + held[k]][kept]
            single, least = int(n[k] - common[k]), int(_least_overlap(n[k]))
            order = np.lexsort((shingle, frequency))
            wanted = _matches_wanted(least, int(n[k]), np.exp2(frequency[order] / 4), single)
            prefix = order[:n[k] - least + wanted - single]
            match = np.maximum(1, np.arange(len(prefix)) + single - (n[k] - least) + 1)
            rows.append((int(ids[k]), int(n[k]), wanted, shingle.tobytes(), shingle[prefix].view(np.int64),
                         match.astype(np.int32)))
    names = ["doc_id", "n", "wanted", "shingles", "prefix", "match"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    return pa.table([pa.array([r[c] for r in rows], kind) for c, kind in enumerate(kinds)], names)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sets reach the similarity; only repeated shingles can be common."""
    for batch in batches:
        keep = []
        for sets in batch.column("sets"):
            one, two = (np.frombuffer(x, np.uint64) for x in sets.values.field("shingles").to_pylist())
            common = len(np.intersect1d(one, two, True))
            keep.append(100 * common >= PERCENT * (sum(sets.values.field("n").to_pylist()) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that link; each pair brings its own two sets together."""
    pairs = checkpointed(pairs)
    asked = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id"))
    return (sets.select("doc_id", "n", "shingles").join(small_side(asked, 2 * pairs.count()), "doc_id")
            .groupBy("a", "b").agg(F.collect_list(F.struct("n", "shingles")).alias("sets"))
            .mapInArrow(_similar, "a long, b long"))


def _placed(sets: DataFrame) -> DataFrame:
    """One row for each prefix shingle of the documents, which have a ``component``."""
    return sets.select("doc_id", "component", "wanted", "n", (F.octet_length("shingles") / 8).cast("long").alias("repeated"),
                       F.inline(F.arrays_zip("prefix", "match")).alias("shingle", "match"))


def _nearest_heads(placed: DataFrame) -> DataFrame:
    """One pair for each document at most: with the head that it shares most prefix shingles with.

    The head of a shingle is the first document of the least component that has it.
    """
    heads = placed.groupBy("shingle").agg(F.min(F.struct("component", "doc_id")).alias("head"))
    shared = (placed.join(heads, "shingle").filter("component != head.component")
              .groupBy(F.col("doc_id").alias("b"), F.col("head.doc_id").alias("a")).agg(F.count(F.lit(1)).alias("shared")))
    best = shared.groupBy("b").agg(F.max(F.struct("shared", "a")).alias("best"))
    return best.select("best.a", "b")


def _across_components(placed: DataFrame) -> DataFrame:
    """Pairs of documents in different components that share enough prefix shingles."""
    groups = placed.select("shingle", "component").distinct()
    side = lambda s: placed.select("shingle", F.col("component").alias(f"c_{s}"), F.col("doc_id").alias(s),
                                   *(F.col(c).alias(f"{c}_{s}") for c in ("wanted", "match", "n", "repeated")))
    c = lambda s: groups.select("shingle", F.col("component").alias(f"c_{s}"))
    wanted, most = F.least("wanted_a", "wanted_b"), F.least("repeated_a", "repeated_b")
    possible = ((F.greatest("match_a", "match_b") <= wanted)
                & ((100 + PERCENT) * most >= PERCENT * (F.col("n_a") + F.col("n_b"))))   # all that is repeated is common
    shared = (c("a").join(c("b"), "shingle").filter("c_a < c_b")
              .join(side("a"), ["shingle", "c_a"]).join(side("b"), ["shingle", "c_b"]).filter(possible))
    return (shared.groupBy("a", "b", wanted.alias("wanted")).agg(F.count(F.lit(1)).alias("shared"))
            .filter("shared >= wanted").select("a", "b"))


def _mixed(placed: DataFrame) -> DataFrame:
    """Shingles of more than one component, and whether their documents would make too many pairs across components."""
    return (placed.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("shingle").agg(F.sum("n").alias("all"), F.max("n").alias("most")).filter(F.col("all") > F.col("most"))
            .select("shingle", ((F.col("all") - F.col("most")) * F.col("all") > CROWD).alias("crowded")))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per document.

    ``component_id`` is the least ``doc_id`` that links lead to.  A text without
    words (NULL, empty, white space) has no shingles and links to nothing; one
    with fewer than five words has a single shingle, the whole sequence.  Rows
    with the same ``doc_id`` are one document with the shingles of all of them.
    Rows without ``doc_id`` are left out of the search and return NULL.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sizes = checkpointed(texts.mapInArrow(_set_sizes, "doc_id long, n_shingles long, place long"))
    ranges = postings.ranges_for(spark, sizes.agg(F.sum("n_shingles")).first()[0])
    sizes = sizes.withColumn("part", F.shiftright(F.col("place") * ranges, 32).cast("int"))
    repeated = (texts.filter("doc_id is not null").mapInArrow(_entries(ranges), postings.SCHEMA)
                .groupBy("part").applyInArrow(_repeated(ranges), postings.SCHEMA))
    sets = stored(sizes.filter("doc_id is not null").groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(
        _prefixes, "doc_id long, n long, wanted int, shingles binary, prefix array<long>, match array<int>"), "sets")
    links = checkpointed(_links(_nearest_heads(_placed(sets.withColumn("component", F.col("doc_id")))), sets))
    components = checkpointed(connected_components(links).withColumnRenamed("node", "doc_id"))
    placed = _placed(sets.join(components, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
    mixed = checkpointed(_mixed(placed))
    placed = checkpointed(placed.join(mixed, "shingle"))   # both comparisons read these rows several times
    if not mixed.filter("crowded").isEmpty():
        members = placed.filter("crowded").select(F.col("shingle").alias("key"), "doc_id", "component")
        links = links.unionByName(links_in_crowds(members, sets, PERCENT))
        placed = placed.filter("not crowded")
    components = connected_components(links.unionByName(_links(_across_components(placed), sets)))
    return (sizes.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents with the least ``doc_id`` of their group, and all without ``doc_id``; columns as they are."""
    others = near_duplicate_groups(documents).filter("doc_id != component_id").select("doc_id").distinct()
    return without(documents, others, F.col("doc_id") == F.col("dropped_doc_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
