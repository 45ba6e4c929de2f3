-- stg chargebacks actual: reference result over the raw input tables.
SELECT receipt_id, sale_id, brand_id, country_id, original_sale_month, receipt_month, chargeback_actual, variance_vs_accrual FROM raw_chargebacks_actual
