-- Cumulative charge-off rate of each vintage by months on book.
WITH r AS (
    SELECT CAST(date_trunc('month', disbursed_date) AS DATE) AS vintage_month,
           CAST((year(limit_month) - year(disbursed_date)) * 12 + month(limit_month) - month(disbursed_date)
                AS INTEGER) AS mob,
           charge_off, CASE WHEN snapshot_number = 1 THEN COALESCE(funded_amount, 0) ELSE 0 END AS funded_once
    FROM staged_snapshots
),
v AS (SELECT vintage_month, sum(funded_once) AS funded, max(mob) AS max_mob FROM r GROUP BY 1),
grid AS (SELECT vintage_month, funded, CAST(unnest(range(0, greatest(max_mob, 0) + 1)) AS INTEGER) AS months_on_book
         FROM v)
SELECT g.vintage_month, g.months_on_book,
       COALESCE((SELECT sum(charge_off) FROM r WHERE r.vintage_month = g.vintage_month AND r.mob <= g.months_on_book), 0)
           AS cumulative_charge_off,
       (COALESCE((SELECT sum(charge_off) FROM r WHERE r.vintage_month = g.vintage_month
                  AND r.mob <= g.months_on_book), 0) * 100) / NULLIF(g.funded, 0) AS cumulative_loss_rate
FROM grid g
