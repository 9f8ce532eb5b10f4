-- Share of outstanding balance held by NPL loans per vintage.
WITH g AS (
    SELECT vintage_month, sum(COALESCE(last_positive_capital_balance, 0)) AS total_balance,
           sum(CASE WHEN is_npl THEN COALESCE(last_positive_capital_balance, 0) ELSE 0 END) AS npl_balance
    FROM enriched_loans GROUP BY vintage_month
)
SELECT vintage_month, total_balance, npl_balance, (npl_balance * 100) / NULLIF(total_balance, 0) AS npl_balance_rate
FROM g
