-- Charge-offs by vintage and age; ages a vintage hasn't reached take the pooled rate of those that have.
WITH histories AS (
    SELECT loan_id, user_id, CAST(date_trunc('month', disbursed_date) AS DATE) AS vintage_month, funded_amount FROM staged_snapshots WHERE snapshot_number = 1
),
latest AS (SELECT max(limit_month) AS day FROM staged_snapshots),
losses AS (
    SELECT vintage_month, greatest(datediff('month', vintage_month, limit_month), 0) AS age, sum(charge_off) AS lost
    FROM staged_snapshots JOIN histories USING (loan_id, user_id) GROUP BY ALL
),
vintages AS (
    SELECT vintage_month, CAST(datediff('month', vintage_month, (SELECT day FROM latest)) AS INTEGER) AS observed_months,
           coalesce(sum(funded_amount), 0) AS total_funded,
           (SELECT sum(lost) FROM losses l WHERE l.vintage_month = h.vintage_month) AS observed_charge_off
    FROM histories h GROUP BY vintage_month
),
rates AS (
    SELECT a.age, coalesce((SELECT sum(lost) FROM losses JOIN vintages v USING (vintage_month) WHERE losses.age = a.age AND v.observed_months >= a.age)
           / nullif((SELECT sum(total_funded) FROM vintages v WHERE v.observed_months >= a.age), 0), 0) AS rate
    FROM (SELECT unnest(range(0, (SELECT max(observed_months) + 1 FROM vintages))) AS age) a
),
forecast AS (
    SELECT *, observed_charge_off + total_funded * coalesce((SELECT sum(rate) FROM rates WHERE age > observed_months), 0) AS forecast_charge_off
    FROM vintages
)
SELECT vintage_month, observed_months, total_funded, observed_charge_off, 100 * observed_charge_off / nullif(total_funded, 0) AS observed_loss_rate,
       forecast_charge_off, 100 * forecast_charge_off / nullif(total_funded, 0) AS forecast_loss_rate
FROM forecast
