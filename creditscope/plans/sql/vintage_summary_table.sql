-- Printable vintage table.
SELECT strftime(vintage_month, '%Y-%m') AS month, loan_count AS loans,
       CASE WHEN round_even(total_funded, 0) < 0 THEN '-$' ELSE '$' END
           || format('{:,}', CAST(abs(round_even(total_funded, 0)) AS BIGINT)) AS funded,
       CASE printf('%.1f', loss_rate) WHEN '-0.0' THEN '0.0' ELSE printf('%.1f', loss_rate) END || CASE WHEN loss_rate IS NOT NULL THEN '%' END AS loss_rate,
       CASE printf('%.1f', net_margin_rate) WHEN '-0.0' THEN '0.0' ELSE printf('%.1f', net_margin_rate) END || CASE WHEN net_margin_rate IS NOT NULL THEN '%' END AS net_margin_rate
FROM vintage_performance
