-- Rows, columns and business-date range of each raw table.
SELECT 'loan_snapshots' AS table_name, count(*) AS row_count, 14 AS column_count,
       min(limit_month) AS min_date, max(limit_month) AS max_date FROM loan_snapshots
UNION ALL
SELECT 'repayments', count(*), 13, min(CAST(timezone('UTC', event_date) AS DATE)),
       max(CAST(timezone('UTC', event_date) AS DATE)) FROM repayments
UNION ALL
SELECT 'borrowers', count(*), 7,
       min(CASE WHEN regexp_full_match(acquisition_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(acquisition_date, '%Y-%m-%d') AS DATE) END),
       max(CASE WHEN regexp_full_match(acquisition_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(acquisition_date, '%Y-%m-%d') AS DATE) END) FROM borrowers
UNION ALL
SELECT 'borrower_updates', count(*), 8, min(CAST(timezone('UTC', updated_at) AS DATE)),
       max(CAST(timezone('UTC', updated_at) AS DATE)) FROM borrower_updates
