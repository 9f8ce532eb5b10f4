-- Per-loan totals over distinct transactions, however delivered.
WITH d AS (SELECT * FROM repayments QUALIFY row_number() OVER (PARTITION BY repayment_transaction_id) = 1)
SELECT CAST(loan_id AS VARCHAR) AS loan_id, sum(principalamount_trans) AS total_principal_paid,
       sum(interestamount_trans) AS total_interest_paid, sum(amount_trans) AS total_amount_collected,
       count(*) AS count_repayments, max(CAST(timezone('UTC', event_date) AS DATE)) AS last_payment_date
FROM d GROUP BY 1
