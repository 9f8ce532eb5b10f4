-- Profit-and-loss bridge in thousands.
WITH k AS (SELECT * FROM portfolio_kpis),
a AS (SELECT total_revenue / 1000.0 AS a1, -1.0 * total_charge_off / 1000.0 AS a2,
             -1.0 * total_cogs / 1000.0 AS a3, -1.0 * total_cac / 1000.0 AS a4 FROM k),
s AS (
    SELECT 1 AS step_order, 'Revenue' AS step, a1 AS amount_thousands, 0.0 AS start_thousands FROM a
    UNION ALL SELECT 2, 'Charge-offs', a2, a1 FROM a
    UNION ALL SELECT 3, 'COGS', a3, a1 + a2 FROM a
    UNION ALL SELECT 4, 'CAC', a4, a1 + a2 + a3 FROM a
    UNION ALL SELECT 5, 'Net Margin', a1 + a2 + a3 + a4, 0.0 FROM a
)
SELECT CAST(step_order AS INTEGER) AS step_order, step, amount_thousands, start_thousands,
       start_thousands + amount_thousands AS end_thousands
FROM s
