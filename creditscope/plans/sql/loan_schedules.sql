-- One row per instalment of each loan's chosen schedule (earliest month, then smallest text).
WITH chosen AS (
    SELECT loan_id, original_schedule AS s
    FROM staged_snapshots
    WHERE original_schedule IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY limit_month, original_schedule) = 1
),
arrays AS (
    SELECT loan_id, s FROM chosen WHERE json_valid(s) AND json_type(CAST(s AS JSON)) = 'ARRAY'
),
items AS (
    SELECT a.loan_id, CAST(e.key AS BIGINT) AS pos, e.value AS item,
           json_type(e.value) = 'OBJECT' AS is_obj
    FROM arrays a, json_each(a.s) e
),
rows AS (
    SELECT
        loan_id, pos,
        CASE WHEN is_obj AND regexp_full_match(json_extract_string(item, '$.due_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(json_extract_string(item, '$.due_date') AS DATE) END AS expected_due_date,
        CASE WHEN is_obj AND regexp_full_match(json_extract_string(item, '$.payment_due'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
             THEN TRY_CAST(json_extract_string(item, '$.payment_due') AS DOUBLE) END AS expected_total_payment,
        CASE WHEN is_obj AND regexp_full_match(json_extract_string(item, '$.principal_due'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
             THEN TRY_CAST(json_extract_string(item, '$.principal_due') AS DOUBLE) END AS expected_principal,
        CASE WHEN is_obj AND regexp_full_match(json_extract_string(item, '$.interest_due'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
             THEN TRY_CAST(json_extract_string(item, '$.interest_due') AS DOUBLE) END AS expected_interest
    FROM items
)
SELECT
    loan_id, expected_due_date, expected_total_payment, expected_principal, expected_interest,
    row_number() OVER (PARTITION BY loan_id ORDER BY expected_due_date ASC NULLS FIRST, pos) AS installment_number,
    md5(loan_id || '-' || strftime(expected_due_date, '%Y-%m-%d')) AS _schedule_id
FROM rows
