"""Shared passages, on made-up texts."""

import random

import numpy as np

from creditscope.llm import passages


def longest_change(a, b):
    """Fewest insertions and deletions, by the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before if x == y else 1 + min(row[j], row[j - 1])
    return row[-1]


def test_differences_equal_the_full_table():
    rng = random.Random(5)
    for _ in range(400):
        a = [rng.randrange(4) for _ in range(rng.randint(0, 12))]
        b = list(a) if rng.random() < 0.3 else [rng.randrange(4) for _ in range(rng.randint(0, 12))]
        assert passages.differences(np.array(a, int), np.array(b, int)) == longest_change(a, b)


def best_chain(x, y):
    """The highest worth of a chain, from all pairs of matches."""
    worth = []
    for i in range(len(x)):
        earlier = [worth[j] - passages._GAP_COST * (x[i] - x[j] + y[i] - y[j]) for j in range(i) if y[j] < y[i]]
        worth.append(passages.SEED_WORDS + max([0, *earlier]))
    return max(worth)


def test_chains_hold_each_match_once_and_the_best_first():
    rng = random.Random(6)
    for _ in range(200):
        n = rng.randint(1, 25)
        x, y = sorted(rng.sample(range(100), n)), rng.sample(range(100), n)
        found = passages.chains(x, y)
        assert len({c[1] for c in found}) == len(found)
        assert all(a <= b and c <= d for a, b, c, d in found)
        first, last, low, high = found[0]
        inside = [(i, j) for i, j in zip(x, y) if first <= i <= last and low <= j <= high]
        assert best_chain(*zip(*inside)) == best_chain(x, y)


def found_pairs(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, begin string").repartition(3)
    return {(r.doc_id, r.source_id): r for r in passages.shared_passages(table).collect()}


def test_planted_passages_are_found_and_nothing_else(spark):
    rng = random.Random(7)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    exact, fuzzy, line = prose(60), prose(120), prose(14)
    changed = list(fuzzy)
    for i in range(15, 120, 30):
        changed[i] = "other"
    del changed[50]
    text = lambda *parts: " ".join(sum(parts, []))
    rows = [(10, text(prose(300), exact, prose(40)), None), (20, text(prose(7), line, exact), "x"),
            (30, text(exact, prose(500), fuzzy), None), (40, text(prose(90), changed, line, prose(9)).upper(), None),
            (50, text(prose(900), line), None), (60, text(["so"] * 80), None), (70, text(["so"] * 80), None),
            (80, None, None), (90, "", None), (None, text(exact), None), (20, text(prose(7)), "x")]
    found = found_pairs(spark, rows)
    assert set(found) == {(20, 10), (30, 10), (40, 30), (70, 60)}
    assert (found[30, 10].begin, found[30, 10].end, found[30, 10].source_begin) == (0, 60, 300)
    assert found[30, 10].equal == 1
    assert found[40, 30].end - found[40, 30].begin == 119 and 0.9 < found[40, 30].equal < 1


def test_passages_with_many_changed_words_are_found(spark):
    rng = random.Random(8)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    rows, planted = [], {}
    for n in (60, 100, 200):
        for share in (0.05, 0.1, 0.15):
            for _ in range(20):
                passage, doc = prose(n), len(rows)
                changed = list(passage)
                for i in rng.sample(range(n), round(n * share)):
                    changed[i] = f"other{i}"
                rows += [(doc, " ".join(prose(80) + passage + prose(80)), None),
                         (doc + 1, " ".join(prose(50) + changed + prose(90)), None)]
                planted[doc + 1, doc] = n, share
    found = found_pairs(spark, rows)
    assert set(found) <= set(planted)
    for n, share in set(planted.values()):
        whole = [p in found and found[p].end - found[p].begin >= 0.8 * n for p, kind in planted.items() if kind == (n, share)]
        assert sum(whole) >= (0.8 if share > 0.1 else 1) * len(whole), (n, share)


def test_a_passage_whose_halves_stand_in_two_earlier_documents_is_found(spark):
    rng = random.Random(9)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    one, two = prose(35), prose(40)
    text = lambda *parts: " ".join(sum(parts, []))
    rows = [(1, text(prose(50), one, prose(50)), None), (2, text(prose(60), two, prose(30)), None),
            (3, text(prose(20), one, two, prose(70)), None), (4, text(prose(90), one, two, prose(10)), None)]
    found = found_pairs(spark, rows)
    assert set(found) == {(4, 3)}
    assert (found[4, 3].begin, found[4, 3].end, found[4, 3].source_begin, found[4, 3].equal) == (90, 165, 20, 1)


def test_each_copy_in_a_later_document_is_found(spark):
    rng = random.Random(10)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage = prose(70)
    text = lambda *parts: " ".join(sum(parts, []))
    rows = [(1, text(prose(50), passage, prose(50))), (2, text(prose(30), passage, prose(60), passage, prose(20)))]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.begin, r.end, r.source_begin) for r in found) == [(2, 30, 100, 50), (2, 160, 230, 50)]


def test_empty_table(spark):
    assert found_pairs(spark, []) == {}


def changed(text, rng, share):
    return np.array([rng.integers(900, 999) if rng.random() < share else word for word in text], np.uint32)


def test_chains_aligned_together_give_what_each_gives_alone():
    rng = np.random.default_rng(8)
    a, b, begin, end = [], [], [], []
    for share in [0, 0.05, 0.1, 0.15, 0.3] * 6:
        passage = rng.integers(0, 800, rng.integers(40, 300)).astype(np.uint32)
        x, y = rng.integers(1000, 2000, 90).astype(np.uint32), rng.integers(2000, 3000, 70).astype(np.uint32)
        passage_again = changed(passage, rng, share)
        passage_again[20:25] = passage[20:25]
        a.append(np.concatenate([x[:30], passage, x[30:]]))
        b.append(np.concatenate([y[:50], passage_again, y[50:]]))
        begin.append((50, 70))
        end.append((55, 75))
    together = passages.passages_along(a, b, begin, end)
    alone = [(c, *row[1:]) for c in range(len(a)) for row in passages.passages_along(a[c:c + 1], b[c:c + 1], begin[c:c + 1], end[c:c + 1])]
    assert sorted(together) == sorted(alone)
    exact = {row[0]: row[1:] for row in together}
    for c in range(0, 30, 5):
        length = len(a[c]) - 90
        assert exact.get(c) == ((30, 30 + length, 50, 50 + length, 1.0) if length >= 50 else None)
    for c, i, j, k, m, equal in together:
        assert equal == 1 - passages.differences(a[c][i:j], b[c][k:m]) / (j - i + m - k) >= 0.8


def test_equal_words_are_counted_up_to_the_first_other_one():
    a, b = np.array([7] * 3000 + [1], np.uint64), np.array([7] * 3000 + [2], np.uint64)
    start = np.array([0, 5, 2990, 3000])
    assert passages._equal_words(a, b, start, start).tolist() == [3000, 2995, 10, 0]
    assert passages._equal_words(a, b, start, np.array([1, 5, 3000, 3000])).tolist() == [2999, 2995, 0, 0]
