-- Each band's share of funding, Unknown segment left out of rows and divisor.
SELECT risk_segment, risk_band, total_funded,
       (total_funded * 100) / NULLIF(sum(total_funded) OVER (), 0) AS pct_funded
FROM risk_segment_performance WHERE risk_segment <> 'Unknown'
