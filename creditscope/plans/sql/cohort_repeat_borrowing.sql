-- Share of each acquisition cohort with a second loan, by months since acquisition.
WITH loans AS (
    SELECT DISTINCT user_id, loan_id, disbursed_date FROM staged_snapshots WHERE snapshot_number = 1
),
ranked AS (
    SELECT user_id, disbursed_date,
           row_number() OVER (PARTITION BY user_id ORDER BY disbursed_date, loan_id) AS rn
    FROM loans
),
second AS (SELECT user_id, disbursed_date AS second_date FROM ranked WHERE rn = 2),
cohort AS (
    SELECT c.user_id, CAST(date_trunc('month', c.acquisition_date) AS DATE) AS cohort_month,
           CAST((year(s.second_date) - year(c.acquisition_date)) * 12
                + month(s.second_date) - month(c.acquisition_date) AS INTEGER) AS m
    FROM borrower_upsert c LEFT JOIN second s USING (user_id)
    WHERE c.acquisition_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(*) AS customers, max(m) AS max_m FROM cohort GROUP BY cohort_month),
grid AS (
    SELECT cohort_month, customers,
           CAST(unnest(range(0, greatest(COALESCE(max_m, 0), 0) + 1)) AS INTEGER) AS months_since_acquisition
    FROM sizes
)
SELECT g.cohort_month, g.months_since_acquisition, g.customers,
       (SELECT count(*) FROM cohort c WHERE c.cohort_month = g.cohort_month AND c.m <= g.months_since_acquisition)
           AS repeat_customers,
       ((SELECT count(*) FROM cohort c WHERE c.cohort_month = g.cohort_month AND c.m <= g.months_since_acquisition)
           * 100.0) / NULLIF(g.customers, 0) AS repeat_share
FROM grid g
