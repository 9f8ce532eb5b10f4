-- For every snapshot: the instalments of its loan against the payments up to its date, one by one.
WITH due AS (
    SELECT loan_id, installment_number, expected_due_date, greatest(coalesce(CAST(round(expected_principal * 100) AS BIGINT), 0), 0) AS asked
    FROM loan_schedules
),
placed AS (
    SELECT *, sum(asked) OVER (PARTITION BY loan_id ORDER BY expected_due_date ASC NULLS LAST, installment_number) AS up_to FROM due
),
paid AS (
    SELECT s.loan_id, s.user_id, s.limit_month, s.delinquency_status,
           greatest(coalesce(sum(CAST(round(r.paid_principal * 100) AS BIGINT)), 0), 0) AS available
    FROM staged_snapshots s LEFT JOIN staged_repayments r ON r.loan_id = s.loan_id AND r.repayment_date <= s.limit_month
    GROUP BY ALL
),
late AS (
    SELECT p.loan_id, p.user_id, p.limit_month, p.delinquency_status, count(d.installment_number) AS instalments,
           count(*) FILTER (d.asked > 0 AND d.up_to > p.available) AS unpaid,
           coalesce(p.limit_month - min(d.expected_due_date) FILTER (d.asked > 0 AND d.up_to > p.available AND d.expected_due_date < p.limit_month), 0) AS days
    FROM paid p LEFT JOIN placed d USING (loan_id) GROUP BY p.loan_id, p.user_id, p.limit_month, p.delinquency_status
),
named AS (
    SELECT *, CASE WHEN instalments = 0 THEN NULL WHEN unpaid = 0 THEN 'Fully Paid' WHEN days = 0 THEN 'Current' WHEN days < 30 THEN 'Past due (1-29)'
                   WHEN days < 60 THEN 'Past due (30-59)' WHEN days < 90 THEN 'Past due (60-89)' WHEN days < 180 THEN 'Past due (90-179)'
                   ELSE 'Past due (180<)' END AS computed_status
    FROM late
)
SELECT loan_id, user_id, limit_month, delinquency_status AS reported_status,
       CASE WHEN instalments > 0 THEN CAST(days AS INTEGER) END AS days_past_due, computed_status,
       CASE WHEN lower(delinquency_status) <> 'sold' THEN lower(delinquency_status) = lower(computed_status) END AS status_agrees
FROM named
