-- Scheduled totals per loan over its flattened instalments.
SELECT loan_id,
       sum(expected_principal) AS expected_principal_total,
       sum(expected_interest) AS expected_interest_total,
       sum(expected_total_payment) AS expected_total_payment,
       count(*) AS num_installments
FROM loan_schedules
GROUP BY loan_id
