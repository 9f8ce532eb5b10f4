-- Portfolio headline figures from the vintage mart.
WITH t AS (
    SELECT CAST(sum(loan_count) AS BIGINT) AS total_loans, sum(total_funded) AS total_funded,
           sum(total_revenue) AS total_revenue, sum(total_charge_off) AS total_charge_off,
           sum(total_cogs) AS total_cogs, sum(total_cac) AS total_cac,
           sum(total_financial_margin) AS total_financial_margin,
           sum(total_contribution_margin) AS total_contribution_margin, sum(total_net_margin) AS total_net_margin,
           sum(total_interest_paid) AS paid, sum(total_expected_interest) AS expected,
           sum(avg_interest_rate * loan_count) AS rate_x_loans
    FROM vintage_performance
)
SELECT total_loans, total_funded, total_revenue, total_charge_off, total_cogs, total_cac, total_financial_margin,
       total_contribution_margin, total_net_margin,
       (total_net_margin * 100) / NULLIF(total_funded, 0) AS net_margin_rate,
       (total_charge_off * 100) / NULLIF(total_funded, 0) AS loss_rate,
       (paid * 100) / NULLIF(expected, 0) AS interest_collection_rate,
       total_funded / NULLIF(total_loans, 0) AS avg_loan_size,
       rate_x_loans / NULLIF(total_loans, 0) AS avg_interest_rate
FROM t
