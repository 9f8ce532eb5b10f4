-- A merge of all batches equals the staged snapshots over every delivered row.
SELECT loan_id, user_id, limit_month, delinquency_status, funded_amount, last_delinquency_status,
       is_latest_snapshot, snapshot_number, _unique_id
FROM staged_snapshots
