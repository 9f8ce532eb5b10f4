-- DPD code, NPL flag and PAR bucket of every staged snapshot.
WITH c AS (
    SELECT _unique_id, loan_id, user_id, limit_month, delinquency_status,
           CAST(CASE delinquency_status WHEN 'Current' THEN 0 WHEN 'Past due (1-29)' THEN 1
                WHEN 'Past due (30-59)' THEN 30 WHEN 'Past due (60-89)' THEN 60 WHEN 'Past due (90-179)' THEN 90
                WHEN 'Past due (180<)' THEN 180 WHEN 'Fully Paid' THEN -1 WHEN 'Sold' THEN -2 END AS BIGINT)
               AS dpd_bucket,
           COALESCE(delinquency_status IN ('Past due (90-179)', 'Past due (180<)'), false) AS is_npl
    FROM staged_snapshots
)
SELECT *, CASE WHEN dpd_bucket IS NULL THEN 'Unknown' WHEN dpd_bucket < 0 THEN 'Performing'
               WHEN dpd_bucket = 0 THEN 'PAR 0' WHEN dpd_bucket <= 30 THEN 'PAR 1-30'
               WHEN dpd_bucket <= 60 THEN 'PAR 31-60' WHEN dpd_bucket <= 90 THEN 'PAR 61-90'
               ELSE 'PAR 90+' END AS par_bucket
FROM c
