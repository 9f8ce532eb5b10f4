-- Cumulative principal and interest collected per vintage by months on book.
WITH o AS (
    SELECT loan_id, min(disbursed_date) AS disbursed_date, sum(COALESCE(funded_amount, 0)) AS funded
    FROM staged_snapshots WHERE snapshot_number = 1 GROUP BY loan_id
),
p AS (
    SELECT CAST(date_trunc('month', o.disbursed_date) AS DATE) AS vintage_month,
           CAST((year(r.repayment_date) - year(o.disbursed_date)) * 12
                + month(r.repayment_date) - month(o.disbursed_date) AS INTEGER) AS mob,
           COALESCE(r.paid_principal, 0) + COALESCE(r.paid_interest, 0) AS collected
    FROM staged_repayments r JOIN o USING (loan_id)
),
v AS (SELECT CAST(date_trunc('month', disbursed_date) AS DATE) AS vintage_month, sum(funded) AS funded FROM o GROUP BY 1),
s AS (SELECT vintage_month, max(mob) AS max_mob FROM p GROUP BY 1),
grid AS (SELECT v.vintage_month, v.funded, CAST(unnest(range(0, greatest(s.max_mob, 0) + 1)) AS INTEGER) AS mob
         FROM v JOIN s USING (vintage_month)),
c AS (
    SELECT g.vintage_month, g.mob, g.funded,
           COALESCE((SELECT sum(collected) FROM p WHERE p.vintage_month = g.vintage_month AND p.mob <= g.mob), 0)
               AS cumulative_collected
    FROM grid g
)
SELECT vintage_month, mob AS months_on_book, cumulative_collected,
       (cumulative_collected * 100) / NULLIF(funded, 0) AS cumulative_collection_rate
FROM c
