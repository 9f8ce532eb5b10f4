-- Snapshot histories collapsed to loan grain, with final status, DPD code and flags.
WITH g AS (
    SELECT loan_id, user_id, disbursed_date, funded_amount, requested_amount, interest_rate, loan_term_months,
           last_delinquency_status, last_positive_capital_balance,
           sum(cogs_total_cost) AS total_cogs, sum(charge_off) AS total_charge_off
    FROM staged_snapshots
    GROUP BY ALL
),
f AS (
    SELECT *,
        CASE WHEN last_delinquency_status IN ('Past due (30-59)', 'Past due (60-89)', 'Past due (90-179)', 'Past due (180<)')
                  AND total_charge_off > 0 THEN 'Charge Off'
             WHEN last_delinquency_status IN ('Past due (30-59)', 'Past due (60-89)', 'Past due (90-179)', 'Past due (180<)')
                  AND total_charge_off = 0 THEN 'Open Default'
             ELSE last_delinquency_status END AS final_status
    FROM g
)
SELECT loan_id, user_id, disbursed_date, funded_amount, requested_amount, interest_rate, loan_term_months,
       last_delinquency_status, last_positive_capital_balance, total_cogs, total_charge_off, final_status,
       CAST(date_trunc('month', disbursed_date) AS DATE) AS vintage_month,
       CAST(CASE final_status WHEN 'Current' THEN 0 WHEN 'Past due (1-29)' THEN 1 WHEN 'Past due (30-59)' THEN 30
            WHEN 'Past due (60-89)' THEN 60 WHEN 'Past due (90-179)' THEN 90 WHEN 'Past due (180<)' THEN 180
            WHEN 'Charge Off' THEN 180 WHEN 'Open Default' THEN 180 WHEN 'Fully Paid' THEN -1 WHEN 'Sold' THEN -2
            END AS BIGINT) AS dpd_bucket,
       COALESCE(final_status IN ('Past due (90-179)', 'Past due (180<)', 'Charge Off', 'Open Default'), false) AS is_npl,
       COALESCE(total_charge_off > 0, false) AS is_charged_off
FROM f
