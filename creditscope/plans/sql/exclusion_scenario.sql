-- What-if without High and Very High risk lending.
WITH f AS (
    SELECT *, risk_segment IN ('High Risk (4-4.2)', 'Very High Risk (5)') AS ex FROM risk_segment_performance
),
t AS (
    SELECT sum(total_net_margin) AS current_net_margin,
           COALESCE(sum(total_net_margin) FILTER (WHERE ex), 0) AS ex_nm,
           COALESCE(sum(total_funded) FILTER (WHERE NOT ex), 0) AS remaining_funded,
           sum(total_funded) AS all_funded,
           COALESCE(sum(total_charge_off) FILTER (WHERE NOT ex), 0) AS kept_co,
           COALESCE(sum(total_charge_off) FILTER (WHERE ex), 0) AS ex_co,
           sum(total_charge_off) AS all_co
    FROM f
)
SELECT current_net_margin, -ex_nm AS margin_gain, current_net_margin - ex_nm AS remaining_net_margin,
       remaining_funded, (remaining_funded * 100) / NULLIF(all_funded, 0) AS remaining_funded_share,
       (kept_co * 100) / NULLIF(remaining_funded, 0) AS remaining_loss_rate,
       (ex_co * 100) / NULLIF(all_co, 0) AS loss_removed_share
FROM t
