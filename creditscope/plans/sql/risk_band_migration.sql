-- Band moves between the borrower export and the updated dimension.
SELECT COALESCE(b.risk_band, 'null') AS band_before, COALESCE(a.risk_band, 'null') AS band_after,
       count(*) AS customers
FROM staged_customers b JOIN borrower_upsert a USING (user_id)
WHERE b.risk_band IS DISTINCT FROM a.risk_band
GROUP BY ALL
