-- The risk mart read back from its CSV export.
SELECT risk_segment, risk_band, loan_count, total_funded, total_net_margin, loss_rate FROM risk_segment_performance
