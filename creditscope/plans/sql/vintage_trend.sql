-- Margin and loss rate per vintage, revenue and charge-offs in thousands.
SELECT vintage_month, strftime(vintage_month, '%Y-%m') AS vintage_label, net_margin_rate, loss_rate,
       total_revenue / 1000.0 AS revenue_thousands, total_charge_off / 1000.0 AS charge_off_thousands
FROM vintage_performance
