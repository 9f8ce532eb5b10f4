"""The Jaccard join against a comparison of all pairs, on made-up texts."""

import random
import re

import pytest

from creditscope.llm import components, crowds, jaccard_join

nearest = jaccard_join._nearest_heads


def shingle_set(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def expected(rows):
    """Components by comparing every pair."""
    sets = [(i, shingle_set(t)) for i, t in rows]
    least = {i: i for i, _ in rows}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((root(i), root(j)))
                least[y] = x
    return {i: (len(s), root(i)) for i, s in sets}


def invented_documents(seed):
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(300)]
    line = rng.choices(words, k=25)
    texts = [None, "", " \n", "one", "One", "one two three four", "a b c d e", "A b  c\td e", "a b c d e f"]
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(3, 90)) + (line if rng.random() < 0.4 else [])
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    ids = rng.sample(range(-50, 10**6), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_those_of_all_pairs(spark, seed):
    rows = invented_documents(seed)
    found = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected(rows)


@pytest.mark.parametrize("first, crowd, block", [(0, 10_000, 1_000), (0, 3, 5), (10**6, 0, 1_000)])
def test_links_do_not_depend_on_the_way_they_are_found(spark, monkeypatch, first, crowd, block):
    """Without the first comparisons, and with most pairs compared in small blocks."""
    rows = invented_documents(3)
    monkeypatch.setattr(jaccard_join, "CROWD", crowd)
    monkeypatch.setattr(crowds, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(jaccard_join, "_nearest_heads", lambda placed: nearest(placed).limit(first))
    found = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected(rows)


def test_members_of_crowds_are_joined_once(spark, monkeypatch, capsys):
    """The comparison reads them several times, so they come from a checkpoint and not from a join."""
    plans = []

    def seen(members, sets, percent):
        members.explain()
        plans.append(capsys.readouterr().out)
        return crowds.links_in_crowds(members, sets, percent)

    rows = invented_documents(4)
    monkeypatch.setattr(jaccard_join, "CROWD", 3)
    monkeypatch.setattr(jaccard_join, "links_in_crowds", seen)
    monkeypatch.setattr(jaccard_join, "_nearest_heads", lambda placed: nearest(placed).limit(0))
    found = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected(rows)
    assert len(plans) == 1 and "Scan" in plans[0] and "Join" not in plans[0]


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"x{k}" for k in range(30))
    rows = [(1, text, "p"), (1, text, "q"), (2, text, None), (None, text, None), (3, None, "r")]
    found = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, component_id string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, 26, 1), (1, 26, 1), (2, 26, 1), (None, 26, None), (3, 0, 3)], key=str)


def test_empty_table(spark):
    assert jaccard_join.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_path(spark):
    path = [(k, k + 1) for k in range(0, 60)] + [(100, 101), (7, 7), (200, 200)]
    found = components.connected_components(spark.createDataFrame(path, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {
        **{k: 0 for k in range(61)}, 100: 100, 101: 100, 200: 200}
