"""Data-quality checks: key uniqueness, not-null keys and key relationships.

Each check is one distributed aggregation returning a single count, so the
report has one row per check however large the tables are.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values (not all NULL) that occur more than once, with their counts."""
    present = F.lit(False)
    for c in cols:
        present = present | F.col(c).isNotNull()
    return (df.filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose key is NULL."""
    return df.filter(F.col(col).isNull())


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows with a non-null key that has no parent row."""
    parents = parent.select(F.col(key).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    return (child.filter(F.col(col).isNotNull())
            .join(parents, child[col] == parents["_parent_key"], "left_anti"))


@dataclass(frozen=True)
class Check:
    table: str
    columns: tuple[str, ...]
    kind: str  # unique | not_null | relationship
    parent: str | None = None
    parent_key: str | None = None

    @property
    def name(self) -> str:
        return f"{self.table}.{','.join(self.columns)}.{self.kind}"


# The declared key checks of the pipeline's tables.
DECLARED_CHECKS: tuple[Check, ...] = (
    Check("staged_customers", ("user_id",), "unique"),
    Check("staged_customers", ("user_id",), "not_null"),
    Check("staged_snapshots", ("_unique_id",), "unique"),
    Check("staged_snapshots", ("loan_id",), "not_null"),
    Check("staged_snapshots", ("user_id",), "not_null"),
    Check("staged_snapshots", ("user_id",), "relationship", "staged_customers", "user_id"),
    Check("staged_repayments", ("repayment_id",), "unique"),
    Check("staged_repayments", ("loan_id",), "not_null"),
    Check("staged_repayments", ("loan_id",), "relationship", "staged_snapshots", "loan_id"),
    Check("loan_schedules", ("_schedule_id",), "unique"),
    Check("loan_schedules", ("_schedule_id",), "not_null"),
    Check("loan_schedules", ("loan_id",), "relationship", "staged_snapshots", "loan_id"),
    Check("repayment_totals", ("loan_id",), "unique"),
    Check("enriched_loans", ("loan_id",), "unique"),
    Check("enriched_loans", ("loan_id",), "not_null"),
    Check("enriched_loans", ("user_id",), "not_null"),
    Check("fct_vintage_performance", ("vintage_month",), "unique"),
    Check("fct_vintage_performance", ("vintage_month",), "not_null"),
    Check("fct_risk_segment_performance", ("risk_segment", "risk_band"), "unique"),
)

# Checks on keys that the default report leaves out, each a scan or join of its own.
FURTHER_CHECKS: tuple[Check, ...] = (
    Check("staged_snapshots", ("_unique_id",), "not_null"),
    Check("staged_repayments", ("repayment_id",), "not_null"),
    Check("staged_repayments", ("user_id",), "not_null"),
    Check("loan_schedules", ("loan_id",), "not_null"),
    Check("repayment_totals", ("loan_id",), "not_null"),
    Check("risk_segment_performance", ("risk_segment",), "not_null"),
    Check("dim_loans", ("loan_id",), "not_null"),
    Check("dim_loans", ("user_id",), "not_null"),
    Check("dim_loans", ("loan_id",), "unique"),
    Check("staged_repayments", ("user_id",), "relationship", "staged_customers", "user_id"),
    Check("enriched_loans", ("user_id",), "relationship", "staged_customers", "user_id"),
    Check("dim_loans", ("user_id",), "relationship", "staged_customers", "user_id"),
    Check("repayment_totals", ("loan_id",), "relationship", "staged_snapshots", "loan_id"),
)

# Columns the segmentation input must carry.
REQUIRED_LOAN_COLUMNS = ("loan_id", "user_id", "funded_amount", "interest_rate", "loan_term_months",
                         "disbursed_date", "risk_band", "risk_segment", "cac_amount", "expected_principal",
                         "expected_interest")


def _violations(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    df = tables[check.table]
    if check.kind == "unique":
        bad = check_unique(df, check.columns)
    elif check.kind == "not_null":
        bad = check_not_null(df, check.columns[0])
    else:
        bad = check_relationship(df, check.columns[0], tables[check.parent], check.parent_key)
    return bad.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(check.name).alias("check_name"), F.lit(check.table).alias("table_name"),
        F.lit(",".join(check.columns)).alias("column_name"), F.lit(check.kind).alias("kind"),
        F.col("violations").cast("bigint"))


def _not_null_counts(table: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    """All not-null checks of one table in a single aggregation pass."""
    counts = df.agg(*[F.count_if(F.col(c.columns[0]).isNull()).alias(f"_{i}") for i, c in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(c.name).alias("check_name"), F.lit(table).alias("table_name"),
                              F.lit(c.columns[0]).alias("column_name"), F.lit(c.kind).alias("kind"),
                              F.col(f"_{i}").cast("bigint").alias("violations"))
                     for i, c in enumerate(checks)])
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def quality_report(tables: dict[str, DataFrame], checks: Iterable[Check] = DECLARED_CHECKS) -> DataFrame:
    """One row per check with its violation count (unique: distinct duplicated keys; others: rows).

    The not-null checks of a table share one scan; each unique and
    relationship check is one aggregation or anti join.
    """
    wanted = [c for c in checks if c.table in tables and (c.parent is None or c.parent in tables)]
    parts = []
    for table in dict.fromkeys(c.table for c in wanted):
        nn = [c for c in wanted if c.table == table and c.kind == "not_null"]
        if nn:
            parts.append(_not_null_counts(table, tables[table], nn))
    parts += [_violations(c, tables) for c in wanted if c.kind != "not_null"]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def offending_keys(tables: dict[str, DataFrame], checks: Iterable[Check] = FURTHER_CHECKS) -> DataFrame:
    """``(check_name, key, occurrences)`` for every key that fails a check on one column.

    Keys are counted before they are joined to a parent, so a key with many rows is one row there.
    """
    parts = []
    for check in checks:
        key = F.col(check.columns[0])
        keys = tables[check.table].groupBy(key.cast("string").alias("key")).agg(F.count(F.lit(1)).alias("occurrences"))
        if check.kind == "not_null":
            bad = keys.filter("key is null")
        elif check.kind == "unique":
            bad = keys.filter("key is not null and occurrences > 1")
        else:
            parents = tables[check.parent].select(F.col(check.parent_key).cast("string").alias("key")).distinct()
            bad = keys.filter("key is not null").join(parents, "key", "left_anti")
        parts.append(bad.select(F.lit(check.name).alias("check_name"), "key", "occurrences"))
    return reduce(DataFrame.unionByName, parts)


def key_report(offending: DataFrame, checks: Sequence[Check] = FURTHER_CHECKS) -> DataFrame:
    """One row per check, also without violations: duplicated keys of a uniqueness check, failing rows of the others."""
    names = offending.sparkSession.createDataFrame(
        [(c.name, c.table, c.columns[0], c.kind) for c in checks],
        "check_name string, table_name string, column_name string, kind string")
    counts = offending.groupBy("check_name").agg(F.count(F.lit(1)).alias("_keys"), F.sum("occurrences").alias("_rows"))
    n = F.when(F.col("kind") == "unique", F.col("_keys")).otherwise(F.col("_rows"))
    return (names.join(counts, "check_name", "left")
            .select(*names.columns, F.coalesce(n, F.lit(0)).cast("bigint").alias("violations")))


def missing_columns(df: DataFrame, required: Sequence[str] = REQUIRED_LOAN_COLUMNS) -> list[str]:
    """Required columns absent from ``df``, logged as a warning."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        log.warning("required columns missing: %s", ", ".join(missing))
    return missing


class QualityError(RuntimeError):
    """A blocking data check found violations."""


def enforce(report: DataFrame, blocking: Iterable[str]) -> None:
    """Fail when any of the named checks has violations (collects one row per blocking check)."""
    names = list(blocking)
    if not names:
        return
    failed = report.filter(F.col("check_name").isin(*names) & (F.col("violations") > 0)).collect()
    if failed:
        raise QualityError("; ".join(f"{r['check_name']}={r['violations']}" for r in failed))
