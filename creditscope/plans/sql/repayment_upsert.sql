-- A merge of all batches equals the staged repayments over every delivered row.
SELECT repayment_id, loan_id, user_id, repayment_date, total_paid_amount, paid_principal, paid_interest
FROM staged_repayments
