-- Customer dimension after the change feed: latest non-conflicting update per user wins.
WITH typed AS (
    SELECT
        CAST(user_id AS VARCHAR) AS user_id,
        regexp_replace(city, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS city,
        regexp_replace(state, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS state,
        CASE WHEN regexp_full_match(acquisition_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN CAST(try_strptime(acquisition_date, '%Y-%m-%d') AS DATE) END AS acquisition_date,
        regexp_replace(channel, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS acquisition_channel,
        risk_band_production AS risk_band,
        COALESCE(acquisition_cost, 0.0) AS cac_amount,
        updated_at
    FROM borrower_updates
),
versions AS (SELECT DISTINCT * FROM typed),
per_time AS (SELECT user_id, updated_at, count(*) AS n FROM versions GROUP BY user_id, updated_at),
accepted AS (
    SELECT v.* FROM versions v JOIN per_time p USING (user_id, updated_at) WHERE p.n = 1
    QUALIFY row_number() OVER (PARTITION BY v.user_id ORDER BY v.updated_at DESC) = 1
)
SELECT c.* FROM staged_customers c WHERE c.user_id NOT IN (SELECT user_id FROM accepted)
UNION ALL
SELECT user_id, city, state, acquisition_date, acquisition_channel, risk_band, cac_amount FROM accepted
