-- Loss, margin and NPL rates per borrower state, with shares of the whole book.
WITH s AS (
    SELECT lower(NULLIF(state, '')) AS state, count(DISTINCT loan_id) AS loan_count, count(DISTINCT user_id) AS customer_count,
           sum(funded_amount) AS total_funded, sum(total_charge_off) AS total_charge_off, sum(net_margin) AS total_net_margin,
           count(*) FILTER (WHERE is_npl) AS npl_count, count(*) AS n
    FROM enriched_loans GROUP BY 1
)
SELECT state, loan_count, customer_count, total_funded,
       (total_funded * 100) / NULLIF(sum(total_funded) OVER (), 0) AS funded_share,
       total_charge_off, (total_charge_off * 100) / NULLIF(sum(total_charge_off) OVER (), 0) AS charge_off_share,
       (total_charge_off * 100) / NULLIF(total_funded, 0) AS loss_rate, total_net_margin,
       (total_net_margin * 100) / NULLIF(total_funded, 0) AS net_margin_rate,
       npl_count, npl_count * 100.0 / n AS npl_rate
FROM s
