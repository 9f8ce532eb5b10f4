-- Status transitions between consecutive snapshots, split by origination month.
WITH p AS (
    SELECT CAST(date_trunc('month', disbursed_date) AS DATE) AS vintage_month,
           COALESCE(delinquency_status, 'Unknown') AS from_status,
           lead(COALESCE(delinquency_status, 'Unknown')) OVER (PARTITION BY loan_id, user_id ORDER BY limit_month)
               AS to_status
    FROM staged_snapshots
),
g AS (SELECT vintage_month, from_status, to_status, count(*) AS transitions FROM p WHERE to_status IS NOT NULL
      GROUP BY ALL)
SELECT *, (transitions * 100.0) / NULLIF(sum(transitions) OVER (PARTITION BY vintage_month, from_status), 0)
          AS roll_rate
FROM g
