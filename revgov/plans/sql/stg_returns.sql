-- stg returns: reference result over the raw input tables.
SELECT return_id, sale_id, brand_id, country_id, original_sale_month, return_month, return_units, return_value FROM raw_returns
