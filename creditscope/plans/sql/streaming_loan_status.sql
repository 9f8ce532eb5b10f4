-- Latest snapshot of every loan history with its history columns.
SELECT loan_id, user_id, limit_month AS latest_month, delinquency_status, capital_balance, last_delinquency_status,
       last_positive_capital_balance
FROM staged_snapshots WHERE is_latest_snapshot = 1
