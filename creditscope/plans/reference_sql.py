"""Reference SQL (DuckDB dialect) stating what the ledger jobs return.

Each relation has its own ``sql/<name>.sql`` file: one SELECT over the raw
tables (registered as views under their table names) or over earlier
relations by name.  ``reference_sql(name)`` prefixes the relations it
depends on as common table expressions so the statement runs on its own.
It is used by the test suite to check the Spark jobs against an
independent engine.
"""

from __future__ import annotations

from importlib import resources

# Relations each reference statement reads (besides the raw tables).
DEPENDS: dict[str, list[str]] = {
    "staged_customers": [],
    "borrower_upsert": ["staged_customers"],
    "staged_snapshots": [],
    "staged_repayments": [],
    "loan_schedules": ["staged_snapshots"],
    "schedule_totals": ["loan_schedules"],
    "repayment_totals": ["staged_repayments"],
    "collapsed_loans": ["staged_snapshots"],
    "enriched_loans": ["collapsed_loans", "schedule_totals", "repayment_totals", "borrower_upsert"],
    "dim_loans": ["enriched_loans"],
    "vintage_performance": ["enriched_loans"],
    "risk_segment_performance": ["enriched_loans"],
    "orphan_loans": ["collapsed_loans", "borrower_upsert"],
    "split_loans": ["collapsed_loans"],
    "portfolio_kpis": ["vintage_performance"],
    "vintage_trend": ["vintage_performance"],
    "portfolio_composition": ["risk_segment_performance"],
    "pnl_waterfall": ["portfolio_kpis"],
    "exclusion_scenario": ["risk_segment_performance"],
    "break_even_pricing": ["risk_segment_performance"],
    "vintage_summary_table": ["vintage_performance"],
    "vintage_delinquency_rates": ["vintage_performance"],
    "band_yield_analysis": ["risk_segment_performance"],
    "band_ltv_cac": ["risk_segment_performance"],
    "segment_rollup": ["risk_segment_performance"],
    "npl_balance_rate": ["enriched_loans"],
    "state_risk_profile": ["enriched_loans"],
    "cac_double_count": ["enriched_loans"],
    "behavioural_all": ["enriched_loans"],
    "behavioural_loans": ["behavioural_all"],
    "basis_reconciliation": ["behavioural_all"],
    "customer_profiles": ["behavioural_loans"],
    "repeat_customers": ["customer_profiles"],
    "portfolio_snapshot": ["behavioural_loans"],
    "segment_summary": ["behavioural_loans"],
    "profitable_share": ["customer_profiles"],
    "snapshot_dpd_codes": ["staged_snapshots"],
    "par_by_vintage": ["staged_snapshots", "snapshot_dpd_codes"],
    "delinquency_roll_rates": ["staged_snapshots"],
    "collections_vs_schedule": ["loan_schedules", "staged_repayments"],
    "vintage_loss_curve": ["staged_snapshots"],
    "risk_band_migration": ["staged_customers", "borrower_upsert"],
    "lookback_rows": ["staged_snapshots"],
    "load_summary": [],
    "late_arrivals": [],
    "partitioned_snapshot_store": ["staged_snapshots"],
    "snapshot_upsert": ["staged_snapshots"],
    "repayment_upsert": ["staged_repayments"],
    "refresh_repayment_totals": ["repayment_totals"],
    "incremental_portfolio_refresh": ["enriched_loans"],
    "portfolio_build": ["vintage_performance"],
    "mart_csv_roundtrip": ["risk_segment_performance"],
    "streaming_repayment_totals": [],
    "streaming_daily_collections": [],
    "streaming_loan_status": ["staged_snapshots"],
    "clustering_features": ["customer_profiles"],
    "weighted_features": ["clustering_features"],
    "duplicate_deliveries": [],
    "schedule_parse_quarantine": ["staged_snapshots"],
    "vintage_collection_curve": ["staged_snapshots", "staged_repayments"],
    "early_delinquency": ["staged_snapshots"],
    "instalment_payments": ["loan_schedules", "staged_repayments"],
    "delinquency_reconciliation": ["staged_snapshots", "loan_schedules", "staged_repayments"],
    "balance_rollforward": ["staged_snapshots", "staged_repayments"],
    "vintage_loss_forecast": ["staged_snapshots"],
    "channel_unit_economics": ["enriched_loans"],
    "vintage_roll_rates": ["staged_snapshots"],
    "cohort_repeat_borrowing": ["staged_snapshots", "borrower_upsert"],
    "quality_report": ["borrower_upsert", "staged_snapshots", "staged_repayments", "loan_schedules",
                       "repayment_totals", "enriched_loans", "vintage_performance", "risk_segment_performance"],
}


def statement(name: str) -> str:
    """The SELECT of one relation, as stored beside the jobs."""
    return resources.files("creditscope.plans").joinpath("sql", f"{name}.sql").read_text()


def _ordered(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS.get(name, []):
        if dep not in seen:
            _ordered(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def reference_sql(name: str) -> str:
    """A self-contained statement for ``name`` with its dependencies inlined as CTEs."""
    chain = _ordered(name, [])
    ctes = ",\n".join(f"{rel} AS (\n{_strip(statement(rel))}\n)" for rel in chain)
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _strip(sql: str) -> str:
    return "\n".join(line for line in sql.strip().rstrip(";").splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    """Names that have a reference statement."""
    return [n for n in DEPENDS if resources.files("creditscope.plans").joinpath("sql", f"{n}.sql").is_file()]
