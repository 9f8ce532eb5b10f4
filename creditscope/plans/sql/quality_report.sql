-- Violation counts of the declared key checks (unique: duplicated key values; others: rows).
WITH checks AS (
    SELECT 'staged_customers' AS table_name, 'user_id' AS column_name, 'unique' AS kind,
           (SELECT count(*) FROM (SELECT user_id FROM borrower_upsert WHERE user_id IS NOT NULL
                                  GROUP BY user_id HAVING count(*) > 1)) AS violations
    UNION ALL SELECT 'staged_customers', 'user_id', 'not_null',
           (SELECT count(*) FROM borrower_upsert WHERE user_id IS NULL)
    UNION ALL SELECT 'staged_snapshots', '_unique_id', 'unique',
           (SELECT count(*) FROM (SELECT _unique_id FROM staged_snapshots WHERE _unique_id IS NOT NULL
                                  GROUP BY _unique_id HAVING count(*) > 1))
    UNION ALL SELECT 'staged_snapshots', 'loan_id', 'not_null', (SELECT count(*) FROM staged_snapshots WHERE loan_id IS NULL)
    UNION ALL SELECT 'staged_snapshots', 'user_id', 'not_null', (SELECT count(*) FROM staged_snapshots WHERE user_id IS NULL)
    UNION ALL SELECT 'staged_snapshots', 'user_id', 'relationship',
           (SELECT count(*) FROM staged_snapshots s WHERE s.user_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM borrower_upsert c WHERE c.user_id = s.user_id))
    UNION ALL SELECT 'staged_repayments', 'repayment_id', 'unique',
           (SELECT count(*) FROM (SELECT repayment_id FROM staged_repayments WHERE repayment_id IS NOT NULL
                                  GROUP BY repayment_id HAVING count(*) > 1))
    UNION ALL SELECT 'staged_repayments', 'loan_id', 'not_null', (SELECT count(*) FROM staged_repayments WHERE loan_id IS NULL)
    UNION ALL SELECT 'staged_repayments', 'loan_id', 'relationship',
           (SELECT count(*) FROM staged_repayments r WHERE r.loan_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM staged_snapshots s WHERE s.loan_id = r.loan_id))
    UNION ALL SELECT 'loan_schedules', '_schedule_id', 'unique',
           (SELECT count(*) FROM (SELECT _schedule_id FROM loan_schedules WHERE _schedule_id IS NOT NULL
                                  GROUP BY _schedule_id HAVING count(*) > 1))
    UNION ALL SELECT 'loan_schedules', '_schedule_id', 'not_null',
           (SELECT count(*) FROM loan_schedules WHERE _schedule_id IS NULL)
    UNION ALL SELECT 'loan_schedules', 'loan_id', 'relationship',
           (SELECT count(*) FROM loan_schedules l WHERE l.loan_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM staged_snapshots s WHERE s.loan_id = l.loan_id))
    UNION ALL SELECT 'repayment_totals', 'loan_id', 'unique',
           (SELECT count(*) FROM (SELECT loan_id FROM repayment_totals WHERE loan_id IS NOT NULL
                                  GROUP BY loan_id HAVING count(*) > 1))
    UNION ALL SELECT 'enriched_loans', 'loan_id', 'unique',
           (SELECT count(*) FROM (SELECT loan_id FROM enriched_loans WHERE loan_id IS NOT NULL
                                  GROUP BY loan_id HAVING count(*) > 1))
    UNION ALL SELECT 'enriched_loans', 'loan_id', 'not_null', (SELECT count(*) FROM enriched_loans WHERE loan_id IS NULL)
    UNION ALL SELECT 'enriched_loans', 'user_id', 'not_null', (SELECT count(*) FROM enriched_loans WHERE user_id IS NULL)
    UNION ALL SELECT 'fct_vintage_performance', 'vintage_month', 'unique',
           (SELECT count(*) FROM (SELECT vintage_month FROM vintage_performance WHERE vintage_month IS NOT NULL
                                  GROUP BY vintage_month HAVING count(*) > 1))
    UNION ALL SELECT 'fct_vintage_performance', 'vintage_month', 'not_null',
           (SELECT count(*) FROM vintage_performance WHERE vintage_month IS NULL)
    UNION ALL SELECT 'fct_risk_segment_performance', 'risk_segment,risk_band', 'unique',
           (SELECT count(*) FROM (SELECT risk_segment, risk_band FROM risk_segment_performance
                                  WHERE risk_segment IS NOT NULL OR risk_band IS NOT NULL
                                  GROUP BY risk_segment, risk_band HAVING count(*) > 1))
)
SELECT table_name || '.' || column_name || '.' || kind AS check_name, table_name, column_name, kind,
       CAST(violations AS BIGINT) AS violations
FROM checks
