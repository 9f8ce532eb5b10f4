"""Rule tables for the classification expressions, every branch and boundary including NULL."""

import pytest
from pyspark.sql import functions as F

from creditscope.functions import rules
from creditscope.functions.arith import pct, safe_divide
from creditscope.functions.text import strip_blanks, whole_number


def values(spark, data, schema, expr):
    df = spark.createDataFrame(data, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_risk_segment_boundaries(spark):
    bands = ["1", "2", "2.0001", "3", "4", "4.1", "4.2", "4.21", "5", "missing_score", None, "NaN", " 3"]
    got = values(spark, [(b,) for b in bands], "b string", rules.risk_segment("b"))
    assert got == [rules.LOW, rules.LOW, rules.MEDIUM, rules.MEDIUM, rules.HIGH, rules.HIGH, rules.HIGH,
                   rules.VERY_HIGH, rules.VERY_HIGH, rules.UNKNOWN, rules.UNKNOWN, rules.UNKNOWN, rules.MEDIUM]


def test_final_status_and_codes(spark):
    data = [("Past due (30-59)", 0.0), ("Past due (180<)", 5.0), ("Past due (90-179)", -1.0),
            ("Past due (1-29)", 9.0), ("Current", 0.0), ("Sold", 3.0), (None, 0.0), ("current", 0.0)]
    df = spark.createDataFrame(data, "s string, amt double")
    final = rules.final_loan_status("amt", "s")
    rows = df.select(final.alias("f"), rules.final_dpd_bucket(final).alias("d"),
                     rules.final_is_npl(final).alias("n")).collect()
    assert [r.f for r in rows] == ["Open Default", "Charge Off", "Past due (90-179)", "Past due (1-29)",
                                   "Current", "Sold", None, "current"]
    # A 30-59 day loan in open default counts as 180 days and non-performing.
    assert [r.d for r in rows] == [180, 180, 90, 1, 0, -2, None, None]
    assert [r.n for r in rows] == [True, True, True, False, False, False, False, False]


def test_snapshot_codes_and_par(spark):
    statuses = list(rules.DPD_CODES) + [None, "current", "Charge Off"]
    df = spark.createDataFrame([(s,) for s in statuses], "s string")
    rows = df.select(rules.dpd_bucket("s").alias("d"), rules.is_npl("s").alias("n"),
                     rules.par_bucket(rules.dpd_bucket("s")).alias("p")).collect()
    assert [r.d for r in rows] == [0, 1, 30, 60, 90, 180, -1, -2, None, None, None]
    assert [r.n for r in rows] == [False] * 4 + [True, True] + [False] * 5
    # Codes are lower bounds while buckets test upper bounds, so 90 lands in PAR 61-90.
    assert [r.p for r in rows] == ["PAR 0", "PAR 1-30", "PAR 1-30", "PAR 31-60", "PAR 61-90", "PAR 90+",
                                   "Performing", "Performing", "Unknown", "Unknown", "Unknown"]


def test_keyword_charge_off_misses_charge_off(spark):
    statuses = ["Open Default", "Sold", "Charge Off", "Current", None, "WRITE-OFF pending", "written_off", "co"]
    got = values(spark, [(s,) for s in statuses], "s string", rules.charged_off_by_keyword("s"))
    assert got == [1, 1, 0, 0, 0, 1, 1, 1]


def test_band_value_and_severity(spark):
    bands = ["1", "4", "4.1", "4.2", "5", "missing_score", None, " 2"]
    assert values(spark, [(b,) for b in bands], "b string", rules.band_value("b")) == [1.0, 4.0, 4.1, 4.2, 5.0,
                                                                                       0.0, 0.0, 0.0]
    segs = [rules.LOW, rules.MEDIUM, rules.HIGH, rules.VERY_HIGH, rules.UNKNOWN, "Other", None]
    assert values(spark, [(s,) for s in segs], "s string", rules.severity_rank("s")) == [1, 2, 3, 4, 5, 6, 6]


def test_ratios(spark):
    df = spark.createDataFrame([(1.0, 4.0), (1.0, 0.0), (None, 2.0), (3.0, None)], "a double, b double")
    assert [r[0] for r in df.select(pct("a", "b")).collect()] == [25.0, None, None, None]
    assert [r[0] for r in df.select(safe_divide("a", "b", 7.0)).collect()] == [0.25, 7.0, None, 7.0]


@pytest.mark.parametrize("text,expected", [(" 12 ", 12), ("6.0", None), ("", None), (None, None), ("\t3\n", 3)])
def test_term_parsing(spark, text, expected):
    assert values(spark, [(text,)], "t string", whole_number("t")) == [expected]


def test_strip_blanks(spark):
    got = values(spark, [(" \tMérida\n",), (None,), ("  ",)], "c string", strip_blanks("c"))
    assert got == ["Mérida", None, ""]


def test_cluster_labels(spark):
    from creditscope.operators.segmentation import cluster_label
    data = [(0, 4.0, 1.0, 50.0), (1, 4.0, 0.0, 50.0), (2, 25.0, -25.0, 90.0), (3, 15.0, 5.0, 85.0),
            (4, 10.0, 5.0, 50.0), (5, None, None, None)]
    df = spark.createDataFrame(data, "id int, l double, m double, c double")
    got = [r[0] for r in df.select(cluster_label(F.col("id"), F.col("l"), F.col("m"), F.col("c"))).collect()]
    assert got == ["Profitable_Core", "Low_Risk_Thin_Margin", "Toxic_High_Risk", "Struggling_Attempting",
                   "Cluster_4_Mixed", "Cluster_5_Mixed"]
