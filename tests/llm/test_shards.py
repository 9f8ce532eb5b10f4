"""The global shuffle into shards."""

from collections import Counter

from pyspark.sql import functions as F

from creditscope.llm import shards


def test_places_are_a_permutation(spark):
    for total in (1, 2, 3, 5, 10, 97, 1000, 1025):
        rows = spark.range(total).select(shards.shuffled_place(F.col("id"), total, seed=3).alias("p"))
        assert sorted(r.p for r in rows.collect()) == list(range(total))


def test_shards_are_level_gapless_and_reproducible(spark):
    table = spark.createDataFrame([(k % 50, str(k), k) for k in range(203)] + [(None, None, 9)], "doc_id long, text string, slot long")
    table = table.drop("slot")
    run = lambda: shards.shuffle_into_shards(table.repartition(7), ["doc_id", "text"], 8).collect()
    found = run()
    counts = Counter(r.shard for r in found)
    assert len(found) == 204 and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))
    assert sorted(map(str, found)) == sorted(map(str, run()))
    assert [r.row_number for r in sorted(found, key=lambda r: r.row_number)] == list(range(204))
    assert found != sorted(found, key=lambda r: (r.shard, r.slot, r.row_number))


def test_empty_table_and_written_folders(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert shards.shuffle_into_shards(empty, ["doc_id"], 8).count() == 0
    docs = spark.createDataFrame([(k, f"t{k}") for k in range(20)], "doc_id long, text string")
    shards.write_shards(docs, shards.shuffle_into_shards(docs.select("doc_id"), ["doc_id"], 3), str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert {(r.doc_id, r.text) for r in back.collect()} == {(k, f"t{k}") for k in range(20)}
    assert back.select("shard").distinct().count() == 3
