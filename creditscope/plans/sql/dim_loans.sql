-- The loan mart: every ledger row in mart column order.
SELECT * FROM enriched_loans
