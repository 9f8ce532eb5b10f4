-- Acquisition cost charged repeatedly to borrowers with several ledger rows.
SELECT user_id, count(*) AS loan_rows, max(cac_amount) AS cac_per_customer, sum(cac_amount) AS cac_charged,
       sum(cac_amount) - max(cac_amount) AS cac_excess
FROM enriched_loans WHERE cac_amount IS NOT NULL
GROUP BY user_id HAVING count(*) > 1
