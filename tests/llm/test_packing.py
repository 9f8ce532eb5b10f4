"""Packing: an exact round trip of made-up texts, the curve and the word encoder."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest

from creditscope.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.default_tokenizer()


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_each_point_once_in_single_steps(dimensions, bits):
    points = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    key = packing.hilbert_key(points, bits)
    assert sorted(key) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(key)], axis=0)).sum(axis=1) == 1).all()


def test_words_encode_as_their_texts(tokenizer):
    encoder, rng = packing.WordEncoder(tokenizer), random.Random(1)
    letters = "aAéÉe\u0301'sTS 12\t\n\x1c\x85\xa0\u3000.,!<|>\u0130Σσςßñ日😀%"
    for _ in range(1500):
        text = "".join(rng.choices(letters, k=rng.randint(0, 25))) + rng.choice(["", "<|endoftext|>", "a<|startoftext|>b"])
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_every_token_has_one_place(spark, tokenizer):
    encoder = packing.WordEncoder(tokenizer)
    rng = random.Random(2)
    rows = [(k, " ".join(rng.choices(["one", "two", "house", "Tree,", "xyzzy"], k=rng.choice([0, 3, 40, 300])))) for k in range(40)]
    rows += [(50, None), (51, " "), (None, "no id")]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), tokenizer, 64).cache()
    found = pieces.collect()
    for doc, text in rows:
        parts = sorted((r for r in found if r.doc_id == doc), key=lambda r: r.start)
        ids = encoder.encode([text])[0] + np.array([2], "<u4").tobytes()
        assert b"".join(r.ids for r in parts) == ids and {r.doc_tokens for r in parts} == {len(ids) // 4}
        assert all(r.length == len(r.ids) // 4 > 0 for r in parts)
    whole = packing.sequences(pieces).orderBy("sequence_id").collect()
    assert [r.sequence_id for r in whole] == list(range(len(whole)))
    assert all(r.length == 64 for r in whole[:-1]) and 0 < whole[-1].length <= 64
    for r in whole:
        parts = sorted((p for p in found if p.sequence_id == r.sequence_id), key=lambda p: p.offset)
        assert zlib.crc32(r.ids) == zlib.crc32(b"".join(p.ids for p in parts))
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]


def test_empty_table(spark, tokenizer):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0
