-- Loan histories 30+ days past due within their first three months on book, per vintage.
WITH f AS (
    SELECT CAST(date_trunc('month', disbursed_date) AS DATE) AS vintage_month, loan_id, user_id,
           max(CASE WHEN (year(limit_month) - year(disbursed_date)) * 12 + month(limit_month) - month(disbursed_date)
                         BETWEEN 1 AND 3
                     AND delinquency_status IN ('Past due (30-59)', 'Past due (60-89)', 'Past due (90-179)',
                                                'Past due (180<)') THEN 1 ELSE 0 END) AS early
    FROM staged_snapshots GROUP BY ALL
)
SELECT vintage_month, count(*) AS loans, CAST(sum(early) AS BIGINT) AS early_delinquent,
       (sum(early) * 100.0) / NULLIF(count(*), 0) AS early_delinquency_rate
FROM f GROUP BY vintage_month
