"""Decontamination against a comparison of every document with every item, on made-up texts."""

import random

from creditscope.llm import decontamination
from tests.llm.test_jaccard_join import shingle_set


def test_contained_items_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    prose = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]
    items = [(k, " ".join(prose(n))) for k, n in enumerate([3, 5, 6, 9, 20, 35, 60, 60, 200])] + [(90, None), (91, " "), (0, None)]
    docs = [(None, items[4][1]), (1, None), (2, ""), (3, items[0][1].upper()), (4, "x " + items[0][1])]
    for doc in range(5, 60):
        words = prose(rng.choice([0, 4, 50, 700]))
        for _, text in rng.sample(items[:9], 2):
            part = text.split()
            for _ in range(rng.choice([0, 0, 1, 3])):
                part[rng.randrange(len(part))] = "other"
            at = rng.randint(0, len(words))
            words[at:at] = part
        docs.append((doc, "\n".join(words)))
    docs.append(docs[-1])
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    found = decontamination.contaminated(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = {(d, i) for d, text in docs for i, item in items
                if (s := shingle_set(item)) and len(s & shingle_set(text)) >= 0.8 * len(s)}
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    kept = decontamination.remove_contaminated(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, _ in docs if d is not None and d not in {e[0] for e in expected})


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contaminated(docs, items).count() == 0
    assert decontamination.contaminated(docs.limit(0), spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0
    assert decontamination.remove_contaminated(docs, items).count() == 1
