-- The loan ledger: collapsed loans with customer, schedule and repayment totals, rates and margins.
WITH paid AS (
    SELECT loan_id,
           sum(COALESCE(total_principal_paid, 0)) AS paid_principal,
           sum(COALESCE(total_interest_paid, 0)) AS paid_interest,
           sum(COALESCE(total_fees_paid, 0)) AS paid_fees,
           sum(COALESCE(total_penalties_paid, 0)) AS paid_penalties,
           sum(COALESCE(total_taxes_paid, 0)) AS paid_taxes,
           sum(COALESCE(total_amount_collected, 0)) AS total_collected,
           max(last_payment_date) AS last_payment_date,
           sum(count_repayments) AS count_repayments
    FROM repayment_totals GROUP BY loan_id
),
j AS (
    SELECT c.*, cu.city, cu.state, cu.acquisition_date, cu.acquisition_channel, cu.risk_band, cu.cac_amount,
           s.expected_principal_total AS sp, s.expected_interest_total AS si, s.expected_total_payment AS stp,
           COALESCE(p.paid_principal, 0) AS paid_principal, COALESCE(p.paid_interest, 0) AS paid_interest,
           COALESCE(p.paid_fees, 0) AS paid_fees, COALESCE(p.paid_penalties, 0) AS paid_penalties,
           COALESCE(p.paid_taxes, 0) AS paid_taxes, COALESCE(p.total_collected, 0) AS total_collected,
           p.last_payment_date, CAST(COALESCE(p.count_repayments, 0) AS BIGINT) AS count_repayments
    FROM collapsed_loans c
    LEFT JOIN schedule_totals s ON s.loan_id = c.loan_id
    LEFT JOIN paid p ON p.loan_id = c.loan_id
    LEFT JOIN borrower_upsert cu ON cu.user_id = c.user_id
),
r AS (
    SELECT *,
        CASE WHEN TRY_CAST(risk_band AS DOUBLE) IS NULL OR isnan(TRY_CAST(risk_band AS DOUBLE)) THEN 'Unknown'
             WHEN TRY_CAST(risk_band AS DOUBLE) <= 2 THEN 'Low Risk (1-2)'
             WHEN TRY_CAST(risk_band AS DOUBLE) <= 3 THEN 'Medium Risk (3)'
             WHEN TRY_CAST(risk_band AS DOUBLE) <= 4.2 THEN 'High Risk (4-4.2)'
             ELSE 'Very High Risk (5)' END AS risk_segment,
        paid_interest + paid_fees + paid_penalties AS total_revenue
    FROM j
)
SELECT loan_id, user_id, disbursed_date, vintage_month, funded_amount, requested_amount, interest_rate,
       loan_term_months, city, state, acquisition_date, acquisition_channel, risk_band, risk_segment, cac_amount,
       COALESCE(sp, 0) AS expected_principal, COALESCE(si, 0) AS expected_interest,
       COALESCE(stp, 0) AS expected_total_payment,
       paid_principal, paid_interest, paid_fees, paid_penalties, paid_taxes, total_collected, last_payment_date,
       count_repayments, total_revenue,
       (paid_principal * 100) / NULLIF(sp, 0) AS principal_collection_rate,
       (paid_interest * 100) / NULLIF(si, 0) AS interest_collection_rate,
       (si * 100) / NULLIF(funded_amount, 0) AS expected_yield_rate,
       (paid_interest * 100) / NULLIF(funded_amount, 0) AS actual_yield_rate,
       total_cogs, total_charge_off, last_delinquency_status, final_status, dpd_bucket, is_npl, is_charged_off,
       last_positive_capital_balance,
       total_revenue - total_charge_off AS financial_margin,
       total_revenue - total_charge_off - total_cogs AS contribution_margin,
       total_revenue - total_charge_off - total_cogs - cac_amount AS net_margin
FROM r
