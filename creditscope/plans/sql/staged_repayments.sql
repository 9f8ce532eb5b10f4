-- One typed row per repayment transaction.
SELECT
    CAST(repayment_transaction_id AS VARCHAR) AS repayment_id,
    CAST(loan_id AS VARCHAR) AS loan_id,
    CAST(user_id AS VARCHAR) AS user_id,
    event_date AS repayment_timestamp,
    CAST(timezone('UTC', event_date) AS DATE) AS repayment_date,
    amount_trans AS total_paid_amount,
    principalamount_trans AS paid_principal,
    interestamount_trans AS paid_interest,
    feesamount_trans AS paid_fees,
    penaltyamount_trans AS paid_penalties,
    taxonfeesamount_trans AS tax_on_fees,
    taxoninterestamount_trans AS tax_on_interest,
    taxonpenaltyamount_trans AS tax_on_penalty
FROM repayments
QUALIFY row_number() OVER (PARTITION BY repayment_transaction_id ORDER BY loaded_at) = 1
