-- First-quarter 2025 loans on the behavioural basis.
SELECT * EXCLUDE (ledger_vintage_month, ledger_is_charged_off, ledger_charge_off, ledger_net_margin)
FROM behavioural_all WHERE vintage IN ('2025-01', '2025-02', '2025-03')
