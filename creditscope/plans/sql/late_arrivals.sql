-- Raw rows a 15-day business-date lookback would miss, by table and arrival day.
WITH r AS (
    SELECT 'loan_snapshots' AS table_name, CAST(timezone('UTC', loaded_at) AS DATE) AS arrival_date,
           limit_month AS b FROM loan_snapshots
    UNION ALL
    SELECT 'repayments', CAST(timezone('UTC', loaded_at) AS DATE), CAST(timezone('UTC', event_date) AS DATE)
    FROM repayments
)
SELECT table_name, arrival_date, count(*) AS rows_arrived,
       count(*) FILTER (WHERE b < arrival_date - INTERVAL 15 DAY) AS rows_missed,
       (count(*) FILTER (WHERE b < arrival_date - INTERVAL 15 DAY) * 100.0) / count(*) AS missed_share
FROM r GROUP BY ALL
