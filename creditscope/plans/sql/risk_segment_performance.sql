-- Performance per risk segment and band (a NULL band is its own group).
WITH a AS (
    SELECT risk_segment, risk_band,
           count(DISTINCT loan_id) AS loan_count, count(DISTINCT user_id) AS customer_count, count(*) AS n,
           sum(funded_amount) AS total_funded, avg(funded_amount) AS avg_loan_amount,
           avg(interest_rate) AS avg_interest_rate, sum(expected_interest) AS total_expected_interest,
           sum(paid_interest) AS total_interest_paid, sum(total_charge_off) AS total_charge_off,
           sum(total_cogs) AS total_cogs, sum(cac_amount) AS total_cac, avg(cac_amount) AS avg_cac,
           sum(total_revenue) AS total_revenue, sum(financial_margin) AS total_financial_margin,
           sum(contribution_margin) AS total_contribution_margin, sum(net_margin) AS total_net_margin,
           count(*) FILTER (WHERE is_npl) AS npl_count,
           count(*) FILTER (WHERE is_charged_off) AS charged_off_count
    FROM enriched_loans GROUP BY risk_segment, risk_band
)
SELECT risk_segment, risk_band, loan_count, customer_count, total_funded, avg_loan_amount, avg_interest_rate,
       total_expected_interest,
       (total_expected_interest * 100) / NULLIF(total_funded, 0) AS expected_yield_rate,
       total_interest_paid,
       (total_interest_paid * 100) / NULLIF(total_funded, 0) AS actual_yield_rate,
       (total_interest_paid * 100) / NULLIF(total_expected_interest, 0) AS interest_collection_rate,
       (total_expected_interest * 100) / NULLIF(total_funded, 0)
           - (total_interest_paid * 100) / NULLIF(total_funded, 0) AS yield_gap,
       total_charge_off,
       (total_charge_off * 100) / NULLIF(total_funded, 0) AS loss_rate,
       total_cogs, total_cac, avg_cac, total_revenue,
       (total_revenue * 100) / NULLIF(total_funded, 0) AS revenue_rate,
       total_financial_margin, total_contribution_margin, total_net_margin,
       (total_net_margin * 100) / NULLIF(total_funded, 0) AS net_margin_rate,
       npl_count, (npl_count * 100.0) / NULLIF(n, 0) AS npl_rate_count,
       charged_off_count, (charged_off_count * 100.0) / NULLIF(n, 0) AS charged_off_rate
FROM a
