-- Profiled customers and how many took more than one loan.
SELECT count(*) AS customer_count, count(*) FILTER (WHERE loan_count > 1) AS repeat_count,
       (count(*) FILTER (WHERE loan_count > 1) * 100.0) / NULLIF(count(*), 0) AS repeat_pct
FROM customer_profiles
