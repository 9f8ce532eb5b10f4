-- Deduplicated snapshots (latest delivery per loan, user and month) with history columns.
WITH typed AS (
    SELECT
        CAST(loan_id AS VARCHAR) AS loan_id,
        CAST(user_id AS VARCHAR) AS user_id,
        disbursed_date,
        limit_month,
        regexp_replace(delinquency_status, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS delinquency_status,
        requested_amount,
        founded_amount,
        capital_balance,
        interest_rate,
        COALESCE(charge_off, 0.0) AS charge_off,
        COALESCE(cogs_total_cost, 0.0) AS cogs_total_cost,
        original_schedule,
        CASE WHEN regexp_full_match(regexp_replace(term, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g'), '[0-9]+')
             THEN TRY_CAST(regexp_replace(term, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS BIGINT) END AS loan_term_months,
        loaded_at
    FROM loan_snapshots
),
latest AS (
    SELECT * FROM typed
    QUALIFY row_number() OVER (
        PARTITION BY loan_id, user_id, limit_month
        ORDER BY loaded_at DESC NULLS LAST, capital_balance DESC NULLS LAST, delinquency_status DESC NULLS LAST,
                 founded_amount DESC NULLS LAST, requested_amount DESC NULLS LAST, interest_rate DESC NULLS LAST,
                 charge_off DESC NULLS LAST, cogs_total_cost DESC NULLS LAST, loan_term_months DESC NULLS LAST,
                 disbursed_date DESC NULLS LAST, original_schedule DESC NULLS LAST) = 1
)
SELECT
    loan_id, user_id, disbursed_date, limit_month, delinquency_status, requested_amount, capital_balance,
    interest_rate, charge_off, cogs_total_cost, original_schedule, loan_term_months,
    first_value(founded_amount IGNORE NULLS) OVER w AS funded_amount,
    last_value(CASE WHEN capital_balance > 0 THEN capital_balance END IGNORE NULLS) OVER w
        AS last_positive_capital_balance,
    last_value(delinquency_status IGNORE NULLS) OVER w AS last_delinquency_status,
    row_number() OVER (PARTITION BY loan_id, user_id ORDER BY limit_month DESC) AS is_latest_snapshot,
    row_number() OVER (PARTITION BY loan_id, user_id ORDER BY limit_month) AS snapshot_number,
    md5(loan_id || user_id || strftime(limit_month, '%Y-%m-%d')) AS _unique_id
FROM latest
WINDOW w AS (PARTITION BY loan_id, user_id ORDER BY limit_month
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
