-- stg chargebacks accrual: reference result over the raw input tables.
SELECT accrual_id, sale_id, brand_id, country_id, sale_month, chargeback_accrued FROM raw_chargebacks_accrual
