-- Outstanding balance by vintage and PAR bucket from each loan's latest snapshot.
WITH l AS (
    SELECT CAST(date_trunc('month', s.disbursed_date) AS DATE) AS vintage_month, c.par_bucket,
           COALESCE(s.capital_balance, 0) AS bal
    FROM snapshot_dpd_codes c JOIN staged_snapshots s
         ON s.loan_id = c.loan_id AND s.user_id = c.user_id AND s.limit_month = c.limit_month
    WHERE s.is_latest_snapshot = 1
),
g AS (SELECT vintage_month, par_bucket, count(*) AS loans, sum(bal) AS balance FROM l GROUP BY ALL)
SELECT *, (balance * 100) / NULLIF(sum(balance) OVER (PARTITION BY vintage_month), 0) AS balance_share FROM g
