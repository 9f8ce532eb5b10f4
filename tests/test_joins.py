"""Hot-key salting keeps join results identical while spreading a dominant key."""

from pyspark.sql import functions as F

from creditscope.operators.joins import hot_keys, salted_join
from tests.helpers import assert_same_rows


def test_salted_join_equals_plain_join(spark):
    # A fact table invented for the test: user 'h' holds a third of the rows, 'z' has no dimension row.
    fact = spark.createDataFrame([(f"l{i}", "h" if i % 3 == 0 else ("z" if i % 7 == 0 else f"u{i % 5}"))
                                  for i in range(300)], "loan_id string, user_id string")
    dim = spark.createDataFrame([("h", 1.0), ("u0", 2.0), ("u1", 3.0), ("u2", 4.0), ("u3", 5.0), ("u4", 6.0)],
                                "user_id string, cac double")
    hot = hot_keys(fact, "user_id", 0.25)
    assert [r.user_id for r in hot.collect()] == ["h"]
    got = salted_join(fact, dim, "user_id", hot, spread_by="loan_id", salts=8)
    want = fact.join(dim, "user_id", "left")
    assert_same_rows([tuple(r) for r in got.select(*want.columns).collect()], [tuple(r) for r in want.collect()])
    spread = got.filter(F.col("user_id") == "h").select(F.pmod(F.xxhash64("loan_id"), F.lit(8))).distinct().count()
    assert spread > 1


def test_hot_key_count_is_bounded(spark):
    df = spark.range(1000).select((F.col("id") % 50).cast("string").alias("k"))
    assert hot_keys(df, "k", 0.01).count() <= 100
    assert hot_keys(df, "k", 0.05).count() == 0
