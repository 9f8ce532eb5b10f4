-- Behavioural headline totals.
WITH t AS (
    SELECT count(*) AS loan_count, count(DISTINCT user_id) AS customer_count,
           COALESCE(sum(funded_amount), 0) AS total_funded, COALESCE(sum(total_revenue), 0) AS total_revenue,
           CAST(COALESCE(sum(charged_off), 0) AS BIGINT) AS charged_off_count,
           COALESCE(sum(charge_off_amount), 0) AS loss_amount, COALESCE(sum(net_margin), 0) AS total_net_margin
    FROM behavioural_loans
)
SELECT loan_count, customer_count, total_funded, total_revenue, charged_off_count,
       (charged_off_count * 100.0) / NULLIF(loan_count, 0) AS charged_off_pct, loss_amount,
       (loss_amount * 100) / NULLIF(total_funded, 0) AS loss_rate, total_net_margin,
       (total_net_margin * 100) / NULLIF(total_funded, 0) AS net_margin_rate
FROM t
