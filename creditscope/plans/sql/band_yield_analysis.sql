-- Expected against actual yield per band, ranked by band.
SELECT risk_segment, risk_band,
       CAST(row_number() OVER (ORDER BY TRY_CAST(risk_band AS DOUBLE) ASC NULLS LAST, risk_band, risk_segment)
            AS INTEGER) AS band_rank,
       expected_yield_rate, actual_yield_rate, yield_gap, interest_collection_rate
FROM risk_segment_performance WHERE risk_band IS NOT NULL
