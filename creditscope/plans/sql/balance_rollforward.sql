-- Every month against the latest balance that each loan history had by then.
WITH months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(disbursed_date)), date_trunc('month', max(limit_month)), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM staged_snapshots
),
closing AS (
    SELECT month, sum(round(balance, 2)) AS closing FROM (
        SELECT m.month, s.loan_id, s.user_id, arg_max(s.capital_balance, s.limit_month) AS balance
        FROM months m JOIN staged_snapshots s ON s.limit_month < m.month + INTERVAL 1 MONTH AND s.capital_balance IS NOT NULL GROUP BY ALL)
    GROUP BY month
),
lent AS (SELECT date_trunc('month', disbursed_date) AS month, sum(round(funded_amount, 2)) AS x FROM staged_snapshots WHERE snapshot_number = 1 GROUP BY 1),
got AS (
    SELECT date_trunc('month', repayment_date) AS month, sum(round(paid_principal, 2)) AS x FROM staged_repayments
    WHERE loan_id IN (SELECT loan_id FROM staged_snapshots) GROUP BY 1
),
lost AS (SELECT date_trunc('month', limit_month) AS month, sum(round(charge_off, 2)) AS x FROM staged_snapshots GROUP BY 1),
together AS (
    SELECT m.month, coalesce(c.closing, 0) AS closing_balance, coalesce(l.x, 0) AS disbursed, coalesce(g.x, 0) AS collected_principal,
           coalesce(o.x, 0) AS charged_off, coalesce(lag(c.closing) OVER (ORDER BY m.month), 0) AS opening_balance
    FROM months m LEFT JOIN closing c USING (month) LEFT JOIN lent l USING (month) LEFT JOIN got g USING (month) LEFT JOIN lost o USING (month)
)
SELECT month, round(opening_balance, 2) AS opening_balance, round(disbursed, 2) AS disbursed, round(collected_principal, 2) AS collected_principal,
       round(charged_off, 2) AS charged_off, round(closing_balance, 2) AS closing_balance,
       round(closing_balance - (opening_balance + disbursed - collected_principal - charged_off), 2) AS unexplained
FROM together
