-- chargeback claim lag: reference result over the raw input tables.
SELECT country_id,
       CAST((year(receipt_month) * 12 + month(receipt_month)) - (year(original_sale_month) * 12 + month(original_sale_month)) AS INTEGER) AS lag_months,
       CAST((year(loaded_at) * 12 + month(loaded_at)) - (year(receipt_month) * 12 + month(receipt_month)) AS INTEGER) AS load_delay_months,
       CAST(count(*) AS BIGINT) AS n_claims,
       SUM(chargeback_actual) AS claim_value
FROM raw_chargebacks_actual
GROUP BY ALL
