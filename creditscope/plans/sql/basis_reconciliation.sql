-- Ledger against behavioural charge-offs and net margins per vintage month.
SELECT ledger_vintage_month AS vintage_month,
       count(*) FILTER (WHERE ledger_is_charged_off) AS ledger_charged_off,
       CAST(sum(charged_off) AS BIGINT) AS behavioural_charged_off,
       sum(ledger_charge_off) AS ledger_charge_off,
       sum(charge_off_amount) AS behavioural_charge_off,
       sum(ledger_net_margin) AS ledger_net_margin,
       sum(net_margin) AS behavioural_net_margin,
       count(*) FILTER (WHERE ledger_is_charged_off <> (charged_off = 1)) AS disagreeing_loans
FROM behavioural_all GROUP BY ledger_vintage_month
