-- Standardized features multiplied by the documented business weights.
SELECT user_id, z_loan_count * 1.0 AS w_loan_count, z_avg_interest_rate * 1.0 AS w_avg_interest_rate,
       z_interest_collection_rate * 1.5 AS w_interest_collection_rate, z_yield_gap * 1.2 AS w_yield_gap,
       z_loss_rate * 1.3 AS w_loss_rate, z_net_margin_rate * 1.5 AS w_net_margin_rate,
       z_total_funded * 1.0 AS w_total_funded, z_avg_principal_coll_rate * 1.2 AS w_avg_principal_coll_rate
FROM clustering_features
