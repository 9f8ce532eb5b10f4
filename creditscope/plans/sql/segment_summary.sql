-- Behavioural performance per risk segment with its share of funding.
WITH g AS (
    SELECT risk_segment, count(*) AS loans, count(DISTINCT user_id) AS customers,
           COALESCE(sum(funded_amount), 0) AS total_funded, COALESCE(sum(charge_off_amount), 0) AS total_loss,
           COALESCE(sum(total_revenue), 0) AS total_revenue, COALESCE(sum(total_cogs), 0) AS total_cogs,
           COALESCE(sum(cac_amount), 0) AS total_cac, COALESCE(sum(net_margin), 0) AS total_net_margin,
           avg(interest_collection_rate) AS avg_interest_collection_rate
    FROM behavioural_loans WHERE risk_segment IS NOT NULL GROUP BY risk_segment
)
SELECT risk_segment,
       CAST(CASE risk_segment WHEN 'Low Risk (1-2)' THEN 1 WHEN 'Medium Risk (3)' THEN 2
            WHEN 'High Risk (4-4.2)' THEN 3 WHEN 'Very High Risk (5)' THEN 4 WHEN 'Unknown' THEN 5 ELSE 6 END
            AS INTEGER) AS severity_rank,
       loans, customers, total_funded, total_loss, total_revenue, total_cogs, total_cac, total_net_margin,
       avg_interest_collection_rate,
       (total_loss * 100) / NULLIF(total_funded, 0) AS loss_rate,
       (total_net_margin * 100) / NULLIF(total_funded, 0) AS net_margin_rate,
       (total_funded * 100) / NULLIF(sum(total_funded) OVER (), 0) AS pct_portfolio
FROM g
