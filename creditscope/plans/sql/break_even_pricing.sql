-- Rate increase each loss-making band needs to break even.
WITH b AS (
    SELECT risk_segment, risk_band, avg_interest_rate, loss_rate,
           (-total_net_margin / NULLIF(total_funded, 0)) / NULLIF(1.0 - loss_rate / 100.0, 0) AS required_rate_increase
    FROM risk_segment_performance WHERE risk_band IS NOT NULL
)
SELECT *, avg_interest_rate + required_rate_increase AS target_rate
FROM b
WHERE required_rate_increase > 0 OR (required_rate_increase IS NULL AND loss_rate = 100.0)
