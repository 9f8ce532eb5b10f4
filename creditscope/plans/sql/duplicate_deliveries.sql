-- Natural keys delivered more than once, with the number of differing versions.
WITH s AS (
    SELECT 'loan_snapshots' AS table_name,
           CAST(loan_id AS VARCHAR) || '|' || CAST(user_id AS VARCHAR) || '|' || strftime(limit_month, '%Y-%m-%d')
               AS key_text,
           count(*) AS deliveries,
           count(DISTINCT (disbursed_date, delinquency_status, requested_amount, founded_amount, capital_balance,
                           interest_rate, charge_off, cogs_total_cost, original_schedule, term)) AS versions
    FROM loan_snapshots GROUP BY loan_id, user_id, limit_month HAVING count(*) > 1
),
r AS (
    SELECT 'repayments', CAST(repayment_transaction_id AS VARCHAR), count(*),
           count(DISTINCT (loan_id, user_id, event_date, amount_trans, principalamount_trans, interestamount_trans,
                           feesamount_trans, penaltyamount_trans, taxonfeesamount_trans, taxoninterestamount_trans,
                           taxonpenaltyamount_trans))
    FROM repayments GROUP BY repayment_transaction_id HAVING count(*) > 1
),
u AS (
    SELECT 'borrower_updates',
           CAST(user_id AS VARCHAR) || '|' || strftime(timezone('UTC', updated_at), '%Y-%m-%dT%H:%M:%S.%f'),
           count(*),
           count(DISTINCT (city, state, acquisition_date, channel, risk_band_production, acquisition_cost))
    FROM borrower_updates GROUP BY user_id, updated_at HAVING count(*) > 1
)
SELECT table_name, key_text, deliveries, versions, versions > 1 AS conflicting
FROM (SELECT * FROM s UNION ALL SELECT * FROM r UNION ALL SELECT * FROM u)
