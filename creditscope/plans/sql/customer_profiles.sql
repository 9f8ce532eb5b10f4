-- Lifetime customer profiles from the behavioural loans.
WITH l AS (
    SELECT *, CASE risk_band WHEN '1' THEN 1.0 WHEN '2' THEN 2.0 WHEN '3' THEN 3.0 WHEN '4' THEN 4.0
                   WHEN '4.1' THEN 4.1 WHEN '4.2' THEN 4.2 WHEN '5' THEN 5.0 ELSE 0.0 END AS band
    FROM behavioural_loans
),
modes AS (
    SELECT user_id, kind, value FROM (
        SELECT user_id, kind, value,
               row_number() OVER (PARTITION BY user_id, kind ORDER BY count(*) DESC, value) AS rn
        FROM (SELECT user_id, 'segment' AS kind, risk_segment AS value FROM l
              UNION ALL SELECT user_id, 'channel', acquisition_channel FROM l
              UNION ALL SELECT user_id, 'state', state FROM l)
        WHERE value IS NOT NULL
        GROUP BY user_id, kind, value
    ) WHERE rn = 1
),
a AS (
    SELECT user_id, count(*) AS loan_count, COALESCE(sum(funded_amount), 0) AS total_funded,
           avg(funded_amount) AS avg_loan_size, avg(loan_term_months) AS avg_term, min(vintage) AS first_vintage,
           CAST(date_diff('day', min(disbursed_date), max(disbursed_date)) AS INTEGER) AS customer_tenure_days,
           max(band) AS worst_risk_band, avg(band) AS avg_risk_band,
           sum(interest_rate * funded_amount) AS rate_x_funded,
           COALESCE(sum(expected_interest), 0) AS total_expected_interest,
           COALESCE(sum(paid_interest), 0) AS total_paid_interest,
           COALESCE(sum(total_revenue), 0) AS total_revenue,
           COALESCE(sum(charge_off_amount), 0) AS total_charge_off_amount,
           COALESCE(sum(total_cogs), 0) AS total_cogs,
           CAST(sum(charged_off) AS BIGINT) AS charged_off_loans,
           CAST(max(charged_off) AS INTEGER) AS is_charged_off, CAST(max(has_npl) AS INTEGER) AS has_npl,
           max(cac_amount) AS total_cac, avg(principal_collection_rate) AS avg_principal_coll_rate
    FROM l GROUP BY user_id
),
m AS (
    SELECT a.*, COALESCE(s.value, 'Unknown') AS primary_risk_segment, COALESCE(c.value, 'Unknown') AS channel,
           COALESCE(st.value, 'Unknown') AS state,
           COALESCE(rate_x_funded, 0) / NULLIF(total_funded, 0) AS apr,
           total_revenue - total_charge_off_amount AS fm
    FROM a
    LEFT JOIN modes s ON s.user_id = a.user_id AND s.kind = 'segment'
    LEFT JOIN modes c ON c.user_id = a.user_id AND c.kind = 'channel'
    LEFT JOIN modes st ON st.user_id = a.user_id AND st.kind = 'state'
)
SELECT user_id, loan_count, total_funded, avg_loan_size, avg_term, first_vintage, customer_tenure_days,
       worst_risk_band, avg_risk_band, primary_risk_segment, apr AS avg_interest_rate, apr AS weighted_apr,
       total_expected_interest, total_paid_interest, total_revenue,
       CASE WHEN total_expected_interest > 0 THEN (total_paid_interest * 100.0) / total_expected_interest
            ELSE 0.0 END AS interest_collection_rate,
       (total_paid_interest * 100) / NULLIF(total_funded, 0) AS actual_yield_rate,
       (total_expected_interest * 100) / NULLIF(total_funded, 0) AS expected_yield_rate,
       (total_expected_interest * 100) / NULLIF(total_funded, 0) - (total_paid_interest * 100) / NULLIF(total_funded, 0)
           AS yield_gap,
       charged_off_loans, is_charged_off, has_npl,
       (charged_off_loans * 100.0) / NULLIF(loan_count, 0) AS charge_off_rate,
       total_charge_off_amount,
       (total_charge_off_amount * 100) / NULLIF(total_funded, 0) AS loss_rate,
       total_cogs, total_cac, fm AS financial_margin, fm - total_cogs AS contribution_margin,
       fm - total_cogs - total_cac AS net_margin,
       ((fm - total_cogs - total_cac) * 100) / NULLIF(total_funded, 0) AS net_margin_rate,
       CASE WHEN total_cac > 0 THEN fm / total_cac ELSE 0.0 END AS ltv_cac_ratio,
       channel, state, avg_principal_coll_rate
FROM m
