-- Loans that collapse into more than one ledger row.
SELECT loan_id, count(*) AS row_count, count(DISTINCT interest_rate) AS distinct_rates,
       count(DISTINCT loan_term_months) AS distinct_terms, count(DISTINCT requested_amount) AS distinct_requested
FROM collapsed_loans GROUP BY loan_id HAVING count(*) > 1
