"""Exact deduplication against grouping by text, on made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from creditscope.llm import exact_dedup

ROWS = [(1, "abcdefgh", "x"), (2, "abcdefgh", "y"), (3, "abcdefgx", None), (4, "abc", "x"), (5, "abcabc", "x"), (6, "abc", "x"),
        (7, "", "x"), (8, None, "x"), (9, "éé" * 9, "x"), (10, "éé" * 9, "x"), (11, "ab" * 40, "x"), (12, "ab" * 40 + "a", "x"),
        (13, "ab" * 40, "x"), (2, "abcdefgh", "y"), (None, "abc", "x"), (None, "only here", "x"), (14, "cba", "x"), (15, "cba", "x")]
SCHEMA = "doc_id long, text string, name string"


def expected():
    groups = {}
    for doc, text, _ in ROWS:
        groups.setdefault(text or "", set()).add(doc)
    return sorted(((doc, max((d for d in ids if d is not None), default=None), len(ids), hashlib.sha256(text.encode()).hexdigest())
                   for text, ids in groups.items() for doc in ids), key=str)


@pytest.mark.parametrize("block_bytes", [1, 3, 4096])
def test_groups_equal_those_by_text(spark, block_bytes):
    found = exact_dedup.duplicate_groups(spark.createDataFrame(ROWS, SCHEMA), block_bytes).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == expected()
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_blocks_with_the_same_digest_are_told_apart(spark):
    named = exact_dedup.text_identities(spark.createDataFrame(ROWS, SCHEMA), 3, lambda block: F.length(block).cast("long")).collect()
    by_name = {}
    for r in named:
        by_name.setdefault((r.level, r.name), set()).add(r.text_sha256)
    assert all(len(texts) == 1 for texts in by_name.values())
    assert len(by_name) == len({r.text_sha256 for r in named})


def test_one_row_of_each_text_stays(spark):
    kept = exact_dedup.drop_duplicates(spark.createDataFrame(ROWS, SCHEMA))
    assert kept.columns == ["doc_id", "text", "name"]
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([2, 3, 5, 6, 8, 10, 12, 13, 15, None], key=str)
    nameless = spark.createDataFrame([(None, "abc", "x"), (None, "abc", "y"), (None, "abd", "x")], SCHEMA)
    assert sorted(r.text for r in exact_dedup.drop_duplicates(nameless).collect()) == ["abc", "abd"]
    assert exact_dedup.drop_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
