"""Plan shape guards: the snapshot table is scanned and shuffled once per ledger plan."""

from creditscope.plans import ledger


def final_plan(df) -> str:
    text = df._jdf.queryExecution().executedPlan().toString()
    if "== Final Plan ==" in text:
        text = text.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    return text


def test_enriched_plan_shuffles_snapshots_once(spark, small_dir):
    df = ledger.enriched_loans(spark, small_dir)
    df.collect()
    plan = final_plan(df)
    full_scans = [line for line in plan.splitlines()
                  if "FileScan parquet" in line and "original_schedule" in line]
    assert len(full_scans) == 1, plan
    assert "ReusedExchange" in plan


def test_scan_prunes_columns(spark, small_dir):
    df = ledger.staged_repayments(spark, small_dir).select("loan_id", "paid_principal")
    scan = [line for line in final_plan(df).splitlines() if "FileScan parquet" in line][0]
    assert "taxonfeesamount_trans" not in scan and "paid_principal" not in scan
    assert "principalamount_trans" in scan
