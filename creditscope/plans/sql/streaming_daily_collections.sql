-- Daily collections over distinct transactions with late arrivals counted.
WITH d AS (SELECT * FROM repayments QUALIFY row_number() OVER (PARTITION BY repayment_transaction_id) = 1)
SELECT CAST(timezone('UTC', event_date) AS DATE) AS repayment_date, count(*) AS transactions,
       COALESCE(sum(amount_trans), 0) AS collected, COALESCE(sum(principalamount_trans), 0) AS principal,
       COALESCE(sum(interestamount_trans), 0) AS interest,
       count(*) FILTER (WHERE loaded_at > event_date + INTERVAL 15 DAY) AS late_transactions
FROM d GROUP BY 1
