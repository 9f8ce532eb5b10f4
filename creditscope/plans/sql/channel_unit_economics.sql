-- Ledger economics per acquisition channel, with CAC counted once per customer.
WITH u AS (
    SELECT acquisition_channel, count(*) AS customers, sum(cac) AS customer_cac
    FROM (SELECT acquisition_channel, user_id, max(cac_amount) AS cac FROM enriched_loans GROUP BY ALL)
    GROUP BY acquisition_channel
),
l AS (
    SELECT acquisition_channel, count(*) AS loans, sum(funded_amount) AS total_funded, sum(cac_amount) AS ledger_cac,
           sum(total_revenue) AS total_revenue, sum(total_charge_off) AS total_charge_off,
           sum(net_margin) AS total_net_margin
    FROM enriched_loans GROUP BY acquisition_channel
)
SELECT l.acquisition_channel, loans, customers, total_funded, customer_cac, ledger_cac, total_revenue,
       total_charge_off, total_net_margin,
       customer_cac / NULLIF(customers, 0) AS cac_per_customer,
       total_revenue / NULLIF(customer_cac, 0) AS revenue_to_cac,
       (total_charge_off * 100) / NULLIF(total_funded, 0) AS loss_rate,
       (total_net_margin * 100) / NULLIF(total_funded, 0) AS net_margin_rate
FROM l JOIN u ON l.acquisition_channel IS NOT DISTINCT FROM u.acquisition_channel
