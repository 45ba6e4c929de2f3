-- post with lag: reference result over the raw input tables.
SELECT accrual_id, sale_id, sale_month, CAST(date_trunc('month', sale_month + INTERVAL 2 MONTH) AS DATE) AS posting_month FROM raw_chargebacks_accrual
