"""Centroid clustering compared with a plain version in whole numbers."""

import hashlib
import math
import random

from creditscope.llm import centroids as ce


def plain(rows, clusters, rounds, seed):
    kept = [(i, tuple(math.floor(64 * x) for x in v)) for i, v in rows
            if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:clusters]]
    far = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    best = lambda v: min(range(len(centres)), key=lambda c: (far(v, centres[c]), c))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(best(v), []).append(v)
        centres = [tuple(sum(x) // len(x) for x in zip(*members[c])) if c in members else centre for c, centre in enumerate(centres)]
    return sorted(((i, best(v), far(v, centres[best(v)])) for i, v in kept), key=str), centres


def test_equals_a_plain_version(spark):
    random.seed(4)
    rows = [(k, [random.gauss(k % 3, 0.3) for _ in range(4)]) for k in range(300)]
    rows += [(7, rows[7][1]), (None, [1.0, 2.0, 3.0, 4.0]), (900, None), (901, [1.0]), (902, [1.0, None, 2.0, 3.0]),
             (903, [math.nan, 0.0, 0.0, 0.0]), (904, [math.inf, 0.0, 0.0, 0.0]), (905, [-0.001] * 4)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int")
    for clusters, rounds in ((5, 3), (1, 2), (400, 1)):
        found = ce.cluster_vectors(table.repartition(5), clusters, rounds, dimensions=4)
        expected, centres = plain(rows, clusters, rounds, 1)
        assert sorted(map(tuple, found.vectors.collect()), key=str) == expected
        assert [tuple(c) for c in found.centroids.tolist()] == centres


def test_query_adds_the_sums_of_distances(spark, small_dir):
    rows = ce.vector_clusters(spark, small_dir).collect()
    assert len({r.inertia for r in rows}) == 1 and rows[0].inertia == sum(r.distance for r in rows)
    for r in rows[:20]:
        assert r.cluster_inertia == sum(x.distance for x in rows if x.cluster == r.cluster)
    assert len({(r.cluster, r.centroid_sha256) for r in rows}) == len({r.cluster for r in rows})


def test_extreme_numbers_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1e300, -1e300]), (2, [0.0, 0.0])], "vec_id long, embedding array<double>")
    found = ce.cluster_vectors(table, 1, 1, dimensions=2).vectors.collect()
    assert len(found) == 2 and all(r.distance > 0 for r in found)
    empty = ce.cluster_vectors(table.limit(0), dimensions=2)
    assert empty.vectors.count() == 0 and len(empty.centroids) == 0
