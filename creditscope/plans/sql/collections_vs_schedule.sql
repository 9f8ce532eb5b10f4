-- Scheduled against collected principal and interest per calendar month.
WITH s AS (
    SELECT CAST(date_trunc('month', expected_due_date) AS DATE) AS month, sum(expected_principal) AS sp,
           sum(expected_interest) AS si
    FROM loan_schedules WHERE expected_due_date IS NOT NULL GROUP BY 1
),
c AS (
    SELECT CAST(date_trunc('month', repayment_date) AS DATE) AS month, sum(paid_principal) AS cp,
           sum(paid_interest) AS ci
    FROM staged_repayments GROUP BY 1
),
j AS (
    SELECT COALESCE(s.month, c.month) AS month, COALESCE(sp, 0) AS scheduled_principal,
           COALESCE(si, 0) AS scheduled_interest, COALESCE(cp, 0) AS collected_principal,
           COALESCE(ci, 0) AS collected_interest
    FROM s FULL OUTER JOIN c ON s.month = c.month
)
SELECT *, ((collected_principal + collected_interest) * 100)
          / NULLIF(scheduled_principal + scheduled_interest, 0) AS collection_ratio
FROM j
