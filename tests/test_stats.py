"""Exact and approximate medians against a brute-force computation."""

import math

import numpy as np

from creditscope.operators.stats import approx_medians, exact_medians


def test_exact_medians_match_numpy(spark):
    rng = np.random.default_rng(7)
    a = [float(x) for x in rng.normal(size=101)]
    b = [1.0] * 60 + [float(x) for x in rng.normal(size=41)]  # a very common value
    c = [float("nan"), float("inf"), None] + list(range(98))  # even count of finite values
    rows = [(i, a[i], b[i], None if c[i] is None else float(c[i]), None) for i in range(101)]
    df = spark.createDataFrame(rows, "user_id int, a double, b double, c double, d double")
    got = {r.feature: r for r in exact_medians(df, ["a", "b", "c", "d"], tiebreak="user_id").collect()}
    assert math.isclose(got["a"].median, float(np.median(a)))
    assert math.isclose(got["b"].median, float(np.median(b)))
    finite_c = [float(x) for x in c if x is not None and math.isfinite(x)]
    assert got["c"].n_values == 98 and math.isclose(got["c"].median, float(np.median(finite_c)))
    assert got["d"].n_values == 0 and got["d"].median is None


def test_approx_median_rank_bound(spark):
    values = [float(x) for x in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    r = approx_medians(df, ["a"]).first()
    rank = sorted(values).index(r.approx_median) + 1
    assert r.n_values == 1000 and abs(rank - 500) <= 10
