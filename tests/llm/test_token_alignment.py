"""Alignment of two tokenizers: counts and links compared with a plain count over every pair of tokens."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from creditscope.llm import token_alignment as ta

#: Made-up texts: white space of all kinds, marks of special tokens, letters outside the vocabularies.
TEXTS = ["a plain text about plain things", "a  b\n  c \t d e ", " x", "", None, "<s>hi</s> <|endoftext|> there", "▁a mark",
         "Füße, 東京 und 🎉🎉 im naïve café", "a plain text about plain things", "\x1c odd \x00 bytes", " ", "word" * 400, "é ﬁn 12345,67"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(texts, files):
    """Every figure by comparing all tokens of both sides of each whole text."""
    aligner, found, counts = ta.Aligner(*files), [], Counter()
    for text in texts:
        a = aligner.a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = aligner.b.encode(text) if text else []
        spelled = [b"".join(side[k] for k in ids) for side, ids in ((aligner.a_bytes, a), (aligner.b_bytes, b))]
        if not text or any(s != (" " + text).encode() for s in spelled):
            a, b = [], []
        ranges = []
        for side, ids in ((aligner.a_bytes, a), (aligner.b_bytes, b)):
            ends = np.cumsum([len(side[k]) for k in ids]).tolist()
            ranges.append(list(zip(ids, [0, *ends], ends)))
        links = [(x, y) for x, i, j in ranges[0] for y, k, m in ranges[1] if i < m and k < j]
        groups, begin = [], 0
        for end in sorted({r[2] for r in ranges[0]} & {r[2] for r in ranges[1]}):
            groups.append("|".join(",".join(str(t) for t, i, j in side if begin <= i and j <= end) for side in ranges))
            begin = end
        counts.update(links)
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    rows = [(a, b, g, len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), sha)
            for a, b, g, links, sha in found]
    return rows, {(x, y, n, n == most[y]) for (x, y), n in counts.items()}


def test_equals_a_plain_count(spark, files):
    table = spark.createDataFrame([(k if k % 5 else None, t, k) for k, t in enumerate(TEXTS * 2)], "doc_id long, text string, row long")
    expected, pairs = plain(TEXTS * 2, files)
    found = ta.align_tokenizers(table.repartition(3), *files)
    rows = [tuple(r) for r in found.documents.collect()]
    assert sorted(map(str, rows)) == sorted(str((k if k % 5 else None, *row)) for k, row in enumerate(expected))
    assert {tuple(r) for r in found.pairs.collect()} == pairs


def test_dealing_parts_to_many_tasks_changes_nothing(spark, files, small_dir, monkeypatch):
    run = lambda: sorted(map(str, ta.document_alignments(spark, small_dir).collect()))
    whole = run()
    monkeypatch.setattr(ta, "_TASK_BYTES", 2_000)
    assert run() == whole and len(whole) == spark.read.parquet(f"{small_dir}/documents.parquet").count()


def test_words_have_the_tokens_of_the_whole_text(files):
    aligner = ta.Aligner(*files)
    for text in filter(None, TEXTS):
        words = aligner.words_of(text)
        assert [k for w in words for k in aligner.b.encode(w)] == aligner.b.encode(text)
        ids = lambda t: aligner.a.encode(" " + t, add_special_tokens=False).ids
        assert [k for w in words for k in ids(w)] == ids(text)


def test_merging_in_pieces_equals_a_plain_sum():
    random = np.random.default_rng(3)
    runs, counts = [], Counter()
    for _ in range(7):
        keys = np.unique(random.integers(0, 300, 200)).astype(np.uint64)
        n = random.integers(1, 9, len(keys))
        counts.update(dict(zip(keys.tolist(), n.tolist())))
        runs.append(iter([(keys[i:i + 16], n[i:i + 16]) for i in range(0, len(keys), 16)]))
    found = [(k, n) for keys, n in ta.merged(runs) for k, n in zip(keys.tolist(), n.tolist())]
    assert found == sorted(counts.items())


def test_empty_table(spark, files):
    found = ta.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert found.documents.count() == 0 and found.pairs.count() == 0


def test_pair_numbers_can_be_read_back():
    a, b = np.arange(0, 60_000, 7), np.arange(0, 60_000, 7)[::-1]
    assert all((x == y).all() for x, y in zip(ta.pair_ids(ta.pair_key(a, b)), (a, b)))
