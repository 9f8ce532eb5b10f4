-- The rebuild returns the vintage mart's headline columns.
SELECT vintage_month, loan_count, customer_count, total_funded, total_charge_off, loss_rate, total_net_margin,
       net_margin_rate
FROM vintage_performance
