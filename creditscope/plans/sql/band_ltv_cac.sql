-- Revenue-to-CAC multiple per band against a threefold target.
SELECT risk_segment, risk_band, avg_cac,
       total_revenue / NULLIF(total_cac, 0) AS revenue_to_cac,
       total_financial_margin / NULLIF(total_cac, 0) AS margin_to_cac,
       total_revenue / NULLIF(total_cac, 0) >= 3.0 AS meets_target
FROM risk_segment_performance
