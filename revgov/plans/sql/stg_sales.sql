-- stg sales: reference result over the raw input tables.
SELECT sale_id, brand_id, country_id, sale_month, paid_units_shipped, free_sample_units_shipped,
       paid_units_shipped + free_sample_units_shipped AS total_units_shipped,
       gross_revenue, net_price_per_unit
FROM raw_sales
