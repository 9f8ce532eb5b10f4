-- Standardized eight-feature matrix: medians of finite values impute bad values, then z-scores.
WITH p AS (
    SELECT user_id, CAST(loan_count AS DOUBLE) AS f1, avg_interest_rate AS f2, interest_collection_rate AS f3,
           yield_gap AS f4, loss_rate AS f5, net_margin_rate AS f6, total_funded AS f7, avg_principal_coll_rate AS f8
    FROM customer_profiles
),
med AS (
    SELECT median(f1) FILTER (WHERE isfinite(f1)) AS m1, median(f2) FILTER (WHERE isfinite(f2)) AS m2,
           median(f3) FILTER (WHERE isfinite(f3)) AS m3, median(f4) FILTER (WHERE isfinite(f4)) AS m4,
           median(f5) FILTER (WHERE isfinite(f5)) AS m5, median(f6) FILTER (WHERE isfinite(f6)) AS m6,
           median(f7) FILTER (WHERE isfinite(f7)) AS m7, median(f8) FILTER (WHERE isfinite(f8)) AS m8
    FROM p
),
i AS (
    SELECT user_id,
           CASE WHEN isfinite(f1) THEN f1 ELSE m1 END AS x1, CASE WHEN isfinite(f2) THEN f2 ELSE m2 END AS x2,
           CASE WHEN isfinite(f3) THEN f3 ELSE m3 END AS x3, CASE WHEN isfinite(f4) THEN f4 ELSE m4 END AS x4,
           CASE WHEN isfinite(f5) THEN f5 ELSE m5 END AS x5, CASE WHEN isfinite(f6) THEN f6 ELSE m6 END AS x6,
           CASE WHEN isfinite(f7) THEN f7 ELSE m7 END AS x7, CASE WHEN isfinite(f8) THEN f8 ELSE m8 END AS x8
    FROM p, med
),
s AS (
    SELECT avg(x1) a1, stddev_pop(x1) s1, avg(x2) a2, stddev_pop(x2) s2, avg(x3) a3, stddev_pop(x3) s3,
           avg(x4) a4, stddev_pop(x4) s4, avg(x5) a5, stddev_pop(x5) s5, avg(x6) a6, stddev_pop(x6) s6,
           avg(x7) a7, stddev_pop(x7) s7, avg(x8) a8, stddev_pop(x8) s8
    FROM i
)
SELECT user_id,
       CASE WHEN s1 > 0 THEN (x1 - a1) / s1 ELSE 0.0 END AS z_loan_count,
       CASE WHEN s2 > 0 THEN (x2 - a2) / s2 ELSE 0.0 END AS z_avg_interest_rate,
       CASE WHEN s3 > 0 THEN (x3 - a3) / s3 ELSE 0.0 END AS z_interest_collection_rate,
       CASE WHEN s4 > 0 THEN (x4 - a4) / s4 ELSE 0.0 END AS z_yield_gap,
       CASE WHEN s5 > 0 THEN (x5 - a5) / s5 ELSE 0.0 END AS z_loss_rate,
       CASE WHEN s6 > 0 THEN (x6 - a6) / s6 ELSE 0.0 END AS z_net_margin_rate,
       CASE WHEN s7 > 0 THEN (x7 - a7) / s7 ELSE 0.0 END AS z_total_funded,
       CASE WHEN s8 > 0 THEN (x8 - a8) / s8 ELSE 0.0 END AS z_avg_principal_coll_rate
FROM i, s
