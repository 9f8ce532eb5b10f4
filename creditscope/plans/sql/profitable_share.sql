-- Profitable and loss-making customer shares per worst band.
WITH g AS (
    SELECT worst_risk_band, count(*) AS customers,
           count(*) FILTER (WHERE net_margin > 0) AS profitable, count(*) FILTER (WHERE net_margin < 0) AS loss_making,
           sum(net_margin) FILTER (WHERE net_margin > 0) AS p_nm, sum(total_funded) FILTER (WHERE net_margin > 0) AS p_f,
           sum(net_margin) FILTER (WHERE net_margin < 0) AS l_nm, sum(total_funded) FILTER (WHERE net_margin < 0) AS l_f
    FROM customer_profiles GROUP BY worst_risk_band
)
SELECT worst_risk_band, customers, profitable, loss_making,
       (profitable * 100.0) / NULLIF(customers, 0) AS profitable_pct,
       (loss_making * 100.0) / NULLIF(customers, 0) AS loss_making_pct,
       (p_nm * 100) / NULLIF(p_f, 0) AS profitable_margin_rate,
       (l_nm * 100) / NULLIF(l_f, 0) AS loss_making_margin_rate
FROM g
