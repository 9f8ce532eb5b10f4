-- Merged totals equal the totals over every repayment when all repayments are present.
SELECT loan_id, user_id, total_principal_paid, total_interest_paid, total_amount_collected, last_payment_date,
       count_repayments
FROM repayment_totals
