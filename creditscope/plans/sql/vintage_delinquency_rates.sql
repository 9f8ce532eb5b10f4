-- NPL and charge-off rates per vintage.
SELECT vintage_month, (npl_count * 100.0) / NULLIF(loan_count, 0) AS npl_rate,
       (charged_off_count * 100.0) / NULLIF(loan_count, 0) AS charge_off_rate
FROM vintage_performance
