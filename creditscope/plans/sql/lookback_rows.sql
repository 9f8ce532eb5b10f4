-- Staged snapshots within 15 days before 2026-01-31.
SELECT loan_id, user_id, limit_month, _unique_id, delinquency_status, capital_balance
FROM staged_snapshots WHERE limit_month >= DATE '2026-01-31' - INTERVAL 15 DAY
