-- Bands rolled up to segments.
WITH g AS (
    SELECT risk_segment, sum(total_funded) AS total_funded, sum(total_charge_off) AS co,
           sum(total_net_margin) AS nm, avg(loss_rate) AS mean_band_loss_rate,
           avg(net_margin_rate) AS mean_band_net_margin_rate
    FROM risk_segment_performance GROUP BY risk_segment
)
SELECT risk_segment, total_funded, (total_funded * 100) / NULLIF(sum(total_funded) OVER (), 0) AS funded_share,
       (co * 100) / NULLIF(total_funded, 0) AS loss_rate, (nm * 100) / NULLIF(total_funded, 0) AS net_margin_rate,
       mean_band_loss_rate, mean_band_net_margin_rate
FROM g
