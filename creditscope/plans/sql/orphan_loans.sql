-- Loans whose borrower has no customer row.
SELECT loan_id, user_id, min(vintage_month) AS vintage_month, max(funded_amount) AS funded_amount
FROM collapsed_loans
WHERE user_id NOT IN (SELECT user_id FROM borrower_upsert)
GROUP BY loan_id, user_id
