-- After the refresh the ledger equals the full rebuild over all delivered rows.
SELECT loan_id, user_id, disbursed_date, funded_amount, requested_amount, interest_rate, loan_term_months,
       last_delinquency_status, last_positive_capital_balance, final_status, total_charge_off, paid_principal,
       paid_interest, net_margin, risk_band
FROM enriched_loans
