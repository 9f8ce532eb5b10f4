"""Exact deduplication by deterministic block naming.

Each text is cut into blocks of a fixed number of bytes.  The distinct blocks
of the corpus are sorted and numbered, so that two blocks have the same integer
name exactly when their bytes are equal.  Adjacent names are then paired and the
distinct pairs named in the same way, level by level, until each document has a
single name.  Two texts are equal exactly when they end with the same name at
the same level: there are no collisions to check afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditscope.llm.tables import checkpointed, read_table, running_total, without

BLOCK_BYTES = 8192
_DOCUMENT = ["doc_id", "text_sha256"]


def _blocks(documents: DataFrame, block_bytes: int, sort_key: Callable[[Column], Column]) -> DataFrame:
    """One row per block of each text: document, position, number of blocks, bytes and the key they sort by first."""
    text = F.coalesce(F.col("text"), F.lit(""))
    data = documents.select("doc_id", F.sha2(text, 256).alias("text_sha256"), text.cast("binary").alias("data"))
    n = F.greatest(F.lit(1), F.ceil(F.length("data") / block_bytes)).cast("int")
    return (data.select(*_DOCUMENT, n.alias("blocks"),
                        F.posexplode(F.transform(F.sequence(F.lit(0), n - 1),
                                                 lambda i: F.substring("data", i * block_bytes + 1, F.lit(block_bytes))))
                        .alias("pos", "block"))
            .withColumn("key", sort_key(F.col("block"))))


def _named_blocks(blocks: DataFrame) -> DataFrame:
    """The rows of ``blocks`` with ``name`` in place of the bytes.

    Blocks sort by a 64-bit digest and then by their bytes.  Only the digests
    travel further than the search for distinct blocks: where one digest stands
    for one block, it is enough to find the name.  Blocks that share a digest
    are told apart by their bytes.
    """
    distinct = blocks.groupBy("key", "block").agg(F.count(F.lit(1)).alias("copies"))
    keys = running_total(distinct.groupBy("key").agg(F.count(F.lit(1)).alias("sharing")), ["key"], "name", "sharing")
    named = blocks.drop("block").join(keys, "key")
    shared = keys.filter("sharing > 1")
    if shared.isEmpty():
        return named.drop("key", "sharing")
    told_apart = (blocks.join(shared.select("key"), "key", "left_semi").select("key", "block").distinct()
                  .withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy("block")) - 1))
    apart = (blocks.join(told_apart, ["key", "block"]).join(keys, "key")
             .withColumn("name", F.col("name") + F.col("rank")))
    return named.filter("sharing = 1").drop("key", "sharing").unionByName(apart.select(*_DOCUMENT, "blocks", "pos", "name"))


def text_identities(documents: DataFrame, block_bytes: int = BLOCK_BYTES,
                    sort_key: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """``(doc_id, text_sha256, level, name)``: equal (level, name) means equal text, and the reverse.

    NULL texts count as empty.  Rows that repeat both ``doc_id`` and text are one
    document; a ``doc_id`` with several texts is several documents.
    """
    named = checkpointed(_named_blocks(_blocks(documents, block_bytes, sort_key)))
    finished = [named.filter("blocks = 1").select(*_DOCUMENT, F.lit(0).alias("level"), "name")]
    most = named.agg(F.max("blocks")).first()[0] or 1
    level = 0
    while most > 2 ** level:
        level += 1
        side = lambda odd: F.max(F.when(F.pmod("pos", F.lit(2)) == odd, F.col("name")))
        pairs = (named.filter(F.col("blocks") > 2 ** (level - 1))
                 .groupBy(*_DOCUMENT, "blocks", F.floor(F.col("pos") / 2).cast("int").alias("half"))
                 .agg(side(0).alias("left"), F.coalesce(side(1), F.lit(-1)).alias("right"))
                 .withColumnRenamed("half", "pos"))
        names = running_total(pairs.select("left", "right").distinct(), ["left", "right"], "name")
        named = checkpointed(pairs.join(names, ["left", "right"]).drop("left", "right"))
        finished.append(named.filter(F.col("blocks") <= 2 ** level).select(*_DOCUMENT, F.lit(level).alias("level"), "name"))
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out.distinct()


def duplicate_groups(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the largest ``doc_id`` stays (a NULL id only when all are
    NULL).  An empty table gives no rows.
    """
    identities = checkpointed(text_identities(documents, block_bytes))
    groups = identities.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"),
                                                     F.count(F.lit(1)).alias("group_size"))
    return (identities.join(groups, ["level", "name"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_duplicates(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row of each text, that with the largest ``doc_id``; columns as they are.

    Of rows that repeat both ``doc_id`` and text any one stays.
    """
    dropped = duplicate_groups(documents, block_bytes).filter("not kept").select("doc_id", "text_sha256")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    same = F.col("doc_id").eqNullSafe(F.col("dropped_doc_id")) & (digest == F.col("dropped_text_sha256"))
    kept = without(documents, dropped, same)
    keys = ["dropped_doc_id", "dropped_text_sha256"]
    repeated = checkpointed(documents.groupBy(F.col("doc_id").alias(keys[0]), digest.alias(keys[1]))
                            .agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1").select(*keys))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, same).dropDuplicates(keys).drop(*keys)
    return kept.join(repeated, same, "left_anti").unionByName(once)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, over the whole table."""
    return duplicate_groups(read_table(spark, folder, "documents"))
