"""CSV round trips, the partitioned snapshot store and atomic publishing."""

import datetime as dt

from creditscope.operators import quality
from creditscope.plans.ledger import risk_segment_performance, staged_repayments, staged_snapshots
from creditscope.sources.files import publish_table, read_csv, write_csv, write_table
from tests.helpers import assert_same_rows


def test_mart_csv_roundtrip(spark, small_dir, tmp_path):
    risk = risk_segment_performance(spark, small_dir)
    write_csv(risk, str(tmp_path / "risk"))
    back = read_csv(spark, str(tmp_path / "risk"), schema=risk.schema)
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in risk.collect()], risk.columns)
    inferred = read_csv(spark, str(tmp_path / "risk"))
    assert dict(inferred.dtypes)["risk_band"] == "string"
    bands = {r.risk_band for r in inferred.collect()}
    assert None in bands and all(b is None or isinstance(b, str) for b in bands)
    text = "".join(p.read_text() for p in (tmp_path / "risk").glob("*.csv"))
    assert ",null," in text


def test_publish_is_atomic_and_skips_finished(spark, tmp_path):
    df = spark.range(5)
    path = str(tmp_path / "t")
    assert publish_table(df, path) is True
    assert publish_table(spark.range(9), path) is False
    assert spark.read.parquet(path).count() == 5


def test_publish_replace_keeps_the_old_table_aside(spark, tmp_path):
    path = str(tmp_path / "r")
    publish_table(spark.range(3), path)
    assert publish_table(spark.range(7), path, replace=True) is True
    assert spark.read.parquet(path).count() == 7
    aside = [p for p in tmp_path.iterdir() if p.name.startswith("r.replaced-")]
    assert len(aside) == 1 and spark.read.parquet(str(aside[0])).count() == 3


def test_further_key_checks_name_the_offending_keys(spark):
    """Worked out by hand on a few made-up rows."""
    t = lambda rows, schema: spark.createDataFrame(rows, schema)
    loans = t([("1", "a"), ("1", "b"), ("2", None), (None, "x")], "loan_id string, user_id string")
    tables = {"staged_customers": t([("a",), ("b",)], "user_id string"), "dim_loans": loans, "enriched_loans": loans,
              "staged_snapshots": t([("1", None), ("2", "k")], "loan_id string, _unique_id string"),
              "staged_repayments": t([("r", "a"), (None, "z"), ("s", "z")], "repayment_id string, user_id string"),
              "loan_schedules": t([("1",)], "loan_id string"), "repayment_totals": t([("9",), ("9",)], "loan_id string"),
              "risk_segment_performance": t([("Low",)], "risk_segment string")}
    keys = quality.offending_keys(tables)
    found = {r.check_name: r.violations for r in quality.key_report(keys).collect()}
    assert len(found) == 13
    assert {k: v for k, v in found.items() if v} == {
        "staged_snapshots._unique_id.not_null": 1, "staged_repayments.repayment_id.not_null": 1, "dim_loans.loan_id.not_null": 1,
        "dim_loans.user_id.not_null": 1, "dim_loans.loan_id.unique": 1, "staged_repayments.user_id.relationship": 2,
        "enriched_loans.user_id.relationship": 1, "dim_loans.user_id.relationship": 1, "repayment_totals.loan_id.relationship": 2}
    assert ("dim_loans.loan_id.unique", "1", 2) in {tuple(r) for r in keys.collect()}


def test_partitioned_write_computes_rows_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch
    rows = spark.range(100).mapInArrow(counted, "id long").selectExpr("id", "id % 3 as folder")
    write_table(rows, str(tmp_path / "t"), partition_by=["folder"], sort_within=["id"])
    assert computed.value == 100
    assert spark.read.parquet(str(tmp_path / "t")).filter("folder = id % 3").count() == 100
