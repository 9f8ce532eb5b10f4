-- Typed customer dimension: one row per borrower export row.
SELECT
    CAST(user_id AS VARCHAR) AS user_id,
    regexp_replace(city, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS city,
    regexp_replace(state, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS state,
    CASE WHEN regexp_full_match(acquisition_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime(acquisition_date, '%Y-%m-%d') AS DATE) END AS acquisition_date,
    regexp_replace(channel, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS acquisition_channel,
    risk_band_production AS risk_band,
    COALESCE(acquisition_cost, 0.0) AS cac_amount
FROM borrowers
