"""The Hamming join of signatures against a comparison of all pairs, on made-up texts."""

import random
import re

import numpy as np

from creditscope.llm import crowds, signatures


def shingle_set(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} if words else set()


def expected(rows):
    sets, least = [(i, shingle_set(t)) for i, t in rows], {i: i for i, _ in rows}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                x, y = sorted((root(i), root(j)))
                least[y] = x
    return sorted((i, len(s), root(i), root(i) == i) for i, s in sets)


def invented_documents(seed):
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(200)]
    texts = [None, "", " \n", "one", "One", "one two", "a b c", "A  b\tc", "a b c d"]
    for size in [rng.randint(3, 160) for _ in range(40)]:
        base = rng.choices(words, k=size)
        for _ in range(rng.choice([1, 1, 2, 15])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 30))):
                copy[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(copy))
    return list(zip(rng.sample(range(-50, 10**6), len(texts)), texts))


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    rows = invented_documents(1)
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, component int, key string").repartition(4)
    assert sorted(map(tuple, signatures.near_copies(table).collect())) == expected(rows)
    monkeypatch.setattr(crowds, "BLOCK_DOCUMENTS", 4)
    assert sorted(map(tuple, signatures.near_copies(table).collect())) == expected(rows)


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(5)
    one = rng.integers(0, 1 << 16, (200, 96)).astype(np.uint16)
    two = one.copy()
    for row in two:
        row[rng.choice(96, signatures.SURE_DISTANCE, False)] ^= 1
    keys = [signatures.chunk_keys(x) for x in (one, two)]
    shared = [len(np.intersect1d(a, b)) for a, b in zip(*keys)]
    assert min(shared) > 0 and len(np.intersect1d(keys[0][:100], keys[1][100:])) == 0


def test_agreeing_places_follow_the_similarity():
    rng = np.random.default_rng(6)
    values = rng.integers(0, 1 << 63, 1150).astype(np.uint64)
    same = []
    for _ in range(30):
        rng.shuffle(values)
        signed = signatures.signatures(np.concatenate([values[:1000], values[150:]]), np.array([0, 1000, 2000]))
        same.append((signed[0] == signed[1]).mean())
    assert abs(np.mean(same) - 850 / 1150) < 0.03


def test_repeated_missing_and_no_rows(spark):
    text = " ".join(f"x{k}" for k in range(30))
    rows = [(1, text), (1, "other words here"), (2, text), (None, text), (3, "other words here"), (4, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, signatures.near_copies(table).collect()), key=str) == sorted(
        [(1, 28, 1, True), (1, 1, 1, True), (2, 28, 1, False), (None, 28, None, True), (3, 1, 1, False), (4, 0, 4, True)], key=str)
    assert signatures.near_copies(table.limit(0)).count() == 0
    assert sorted(r.text or "" for r in signatures.drop_near_copies(table).collect()) == ["", "other words here", text, text]


def test_a_large_group_of_near_copies_makes_few_links(spark):
    """Copies of one made-up text, of which many are too different from each other to link."""
    rng = random.Random(8)
    base, rows = [f"w{k}" for k in range(120)], []
    for k in range(2_000):
        copy = list(base)
        for place in rng.sample(range(120), rng.randint(0, 4)):
            copy[place] = f"v{rng.randrange(50)}"
        rows.append((k, " ".join(copy)))
    table = spark.createDataFrame([(k, k, 7) for k, _ in rows], "doc_id long, component long, key long")
    sets = spark.createDataFrame(rows, "doc_id long, text string").mapInArrow(signatures._sets, "doc_id long, n long, shingles binary")
    assert crowds.links_in_crowds(table, sets, 85).count() < 3 * len(rows)
