-- rebate rate drift: reference result over the raw input tables.
WITH sold AS (
    SELECT sale_id, brand_id, sale_month, MAX(gross_revenue) AS gross
    FROM raw_sales WHERE gross_revenue > 0 GROUP BY sale_id, brand_id, sale_month
),
govt AS (
    SELECT sale_id, SUM(amount) AS amount
    FROM (SELECT rebate_id, sale_id, MAX(govt_rebate_amount) AS amount FROM raw_rebates_govt GROUP BY rebate_id, sale_id) GROUP BY sale_id
),
comm AS (
    SELECT sale_id, SUM(amount) AS amount
    FROM (SELECT rebate_id, sale_id, MAX(commercial_rebate_amount) AS amount FROM raw_rebates_commercial GROUP BY rebate_id, sale_id) GROUP BY sale_id
),
cback AS (
    SELECT sale_id, SUM(amount) AS amount
    FROM (SELECT accrual_id, sale_id, MAX(chargeback_accrued) AS amount FROM raw_chargebacks_accrual GROUP BY accrual_id, sale_id) GROUP BY sale_id
)
SELECT s.brand_id, s.sale_month, CAST(SUM(gross) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(SUM(COALESCE(govt.amount, 0)) * 100 AS DOUBLE) / CAST(SUM(gross) AS DOUBLE) AS effective_govt_pct,
       CAST(ANY_VALUE(t.govt_pct) * 100 AS DOUBLE) AS contract_govt_pct,
       CAST(SUM(COALESCE(comm.amount, 0)) * 100 AS DOUBLE) / CAST(SUM(gross) AS DOUBLE) AS effective_commercial_pct,
       CAST(ANY_VALUE(t.comm_pct) * 100 AS DOUBLE) AS contract_commercial_pct,
       CAST(SUM(COALESCE(cback.amount, 0)) * 100 AS DOUBLE) / CAST(SUM(gross) AS DOUBLE) AS effective_chargeback_pct,
       CAST(ANY_VALUE(t.cback_pct) * 100 AS DOUBLE) AS contract_chargeback_pct
FROM sold s
LEFT JOIN govt ON govt.sale_id = s.sale_id
LEFT JOIN comm ON comm.sale_id = s.sale_id
LEFT JOIN cback ON cback.sale_id = s.sale_id
LEFT JOIN contract_terms t ON t.brand_id = s.brand_id
GROUP BY s.brand_id, s.sale_month
