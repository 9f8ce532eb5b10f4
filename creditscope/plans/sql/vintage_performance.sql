-- Performance per origination month.
WITH a AS (
    SELECT vintage_month,
           count(DISTINCT loan_id) AS loan_count, count(DISTINCT user_id) AS customer_count,
           sum(funded_amount) AS total_funded, sum(requested_amount) AS total_requested,
           avg(funded_amount) AS avg_loan_amount, avg(interest_rate) AS avg_interest_rate,
           sum(expected_interest) AS total_expected_interest, sum(expected_principal) AS total_expected_principal,
           sum(paid_interest) AS total_interest_paid, sum(paid_principal) AS total_principal_paid,
           sum(paid_fees) AS total_fees_paid, sum(paid_penalties) AS total_penalties_paid,
           sum(total_collected) AS total_collected, sum(total_revenue) AS total_revenue,
           sum(total_cogs) AS total_cogs, sum(total_charge_off) AS total_charge_off,
           sum(cac_amount) AS total_cac, avg(cac_amount) AS avg_cac,
           sum(financial_margin) AS total_financial_margin, sum(contribution_margin) AS total_contribution_margin,
           sum(net_margin) AS total_net_margin,
           count(*) FILTER (WHERE is_npl) AS npl_count,
           count(*) FILTER (WHERE is_charged_off) AS charged_off_count,
           count(*) FILTER (WHERE final_status = 'Fully Paid') AS fully_paid_count,
           count(*) FILTER (WHERE final_status = 'Open Default') AS open_default_count,
           count(*) FILTER (WHERE final_status = 'Current') AS current_count
    FROM enriched_loans GROUP BY vintage_month
)
SELECT vintage_month, loan_count, customer_count, total_funded, total_requested, avg_loan_amount, avg_interest_rate,
       total_expected_interest, total_expected_principal, total_interest_paid, total_principal_paid,
       total_fees_paid, total_penalties_paid, total_collected, total_revenue,
       (total_interest_paid * 100) / NULLIF(total_expected_interest, 0) AS interest_collection_rate,
       (total_principal_paid * 100) / NULLIF(total_expected_principal, 0) AS principal_collection_rate,
       (total_expected_interest * 100) / NULLIF(total_funded, 0) AS expected_yield_rate,
       (total_interest_paid * 100) / NULLIF(total_funded, 0) AS actual_yield_rate,
       total_cogs, total_charge_off,
       (total_charge_off * 100) / NULLIF(total_funded, 0) AS loss_rate,
       total_cac, avg_cac, total_financial_margin, total_contribution_margin, total_net_margin,
       (total_net_margin * 100) / NULLIF(total_funded, 0) AS net_margin_rate,
       npl_count, charged_off_count, fully_paid_count, open_default_count, current_count
FROM a
