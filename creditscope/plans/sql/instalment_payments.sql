-- Each instalment against all payments of its loan up to 2026-01-31, matched pair by pair.
WITH due AS (
    SELECT loan_id, installment_number, expected_due_date, greatest(coalesce(CAST(round(expected_principal * 100) AS BIGINT), 0), 0) AS asked
    FROM loan_schedules
),
placed AS (
    SELECT *, CAST(sum(asked) OVER (PARTITION BY loan_id ORDER BY expected_due_date ASC NULLS LAST, installment_number) AS BIGINT) AS up_to FROM due
),
days AS (
    SELECT loan_id, repayment_date AS day, sum(coalesce(CAST(round(paid_principal * 100) AS BIGINT), 0)) AS paid
    FROM staged_repayments WHERE repayment_date <= DATE '2026-01-31' GROUP BY ALL
),
totals AS (SELECT loan_id, day, sum(paid) OVER (PARTITION BY loan_id ORDER BY day) AS total FROM days),
paid AS (SELECT loan_id, greatest(sum(paid), 0) AS available FROM days GROUP BY loan_id),
settled AS (
    SELECT p.*, greatest(least(p.asked, coalesce(a.available, 0) - p.up_to + p.asked), 0) AS got,
           (SELECT min(t.day) FROM totals t WHERE t.loan_id = p.loan_id AND t.total >= p.up_to) AS first_day
    FROM placed p LEFT JOIN paid a USING (loan_id)
),
dated AS (
    SELECT *, CASE WHEN got = asked AND asked > 0 THEN first_day END AS settled_date,
           got < asked AND coalesce(expected_due_date < DATE '2026-01-31', false) AS is_overdue
    FROM settled
)
SELECT loan_id, installment_number, expected_due_date, asked / 100.0 AS scheduled_principal, got / 100.0 AS paid_principal,
       (asked - got) / 100.0 AS unpaid_principal, settled_date, is_overdue,
       CAST(CASE WHEN is_overdue THEN DATE '2026-01-31' ELSE settled_date END - expected_due_date AS INTEGER) AS days_late
FROM dated
