-- Every ledger loan restated on the behavioural basis (keyword charge-offs, imputed costs).
WITH b AS (
    SELECT *, strftime(disbursed_date, '%Y-%m') AS vintage,
           CASE WHEN COALESCE(regexp_matches(final_status, '(?i)(Charged Off|Default|Sold|Write-off|CO|written_off)'),
                              false) THEN 1 ELSE 0 END AS charged_off_flag,
           paid_interest + paid_fees + paid_penalties AS revenue,
           COALESCE(total_cogs, funded_amount * 0.04) AS cogs,
           COALESCE(cac_amount, 50.0) AS cac
    FROM enriched_loans
),
c AS (
    SELECT *, CASE WHEN charged_off_flag = 1 THEN funded_amount - paid_principal ELSE 0.0 END AS coa FROM b
)
SELECT loan_id, user_id, vintage, disbursed_date, funded_amount, requested_amount, interest_rate, loan_term_months,
       risk_band, risk_segment, acquisition_channel, state, final_status,
       CAST(charged_off_flag AS INTEGER) AS charged_off,
       CAST(CASE WHEN dpd_bucket >= 90 THEN 1 ELSE 0 END AS INTEGER) AS has_npl,
       expected_interest, expected_principal + expected_interest AS expected_total,
       paid_principal, paid_interest, paid_principal + revenue AS total_collected, revenue AS total_revenue,
       (paid_interest * 100) / NULLIF(expected_interest, 0) AS interest_collection_rate,
       (paid_principal * 100) / NULLIF(expected_principal, 0) AS principal_collection_rate,
       (paid_interest * 100) / NULLIF(funded_amount, 0) AS actual_yield_rate,
       (expected_interest * 100) / NULLIF(funded_amount, 0) AS expected_yield_rate,
       (expected_interest * 100) / NULLIF(funded_amount, 0) - (paid_interest * 100) / NULLIF(funded_amount, 0)
           AS yield_gap,
       cogs AS total_cogs, cac AS cac_amount, coa AS charge_off_amount,
       revenue - coa AS financial_margin, revenue - coa - cogs AS contribution_margin,
       revenue - coa - cogs - cac AS net_margin,
       (coa * 100) / NULLIF(funded_amount, 0) AS loss_rate,
       (revenue * 100) / NULLIF(funded_amount, 0) AS revenue_rate,
       ((revenue - coa - cogs - cac) * 100) / NULLIF(funded_amount, 0) AS net_margin_rate,
       vintage_month AS ledger_vintage_month, is_charged_off AS ledger_is_charged_off,
       total_charge_off AS ledger_charge_off, net_margin AS ledger_net_margin
FROM c
