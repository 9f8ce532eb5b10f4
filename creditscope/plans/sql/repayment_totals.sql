-- Repayment totals per loan and paying borrower.
SELECT loan_id, user_id,
       sum(paid_principal) AS total_principal_paid,
       sum(paid_interest) AS total_interest_paid,
       sum(paid_fees) AS total_fees_paid,
       sum(paid_penalties) AS total_penalties_paid,
       sum(tax_on_fees + tax_on_interest + tax_on_penalty) AS total_taxes_paid,
       sum(total_paid_amount) AS total_amount_collected,
       max(repayment_date) AS last_payment_date,
       count(DISTINCT repayment_id) AS count_repayments
FROM staged_repayments
GROUP BY loan_id, user_id
