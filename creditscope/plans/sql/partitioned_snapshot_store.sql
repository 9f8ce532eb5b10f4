-- The stored snapshot table read back equals the staged snapshots.
SELECT loan_id, user_id, limit_month, disbursed_date, delinquency_status, _unique_id FROM staged_snapshots
