-- stg rebates govt: reference result over the raw input tables.
SELECT rebate_id, sale_id, brand_id, country_id, rebate_month, govt_rebate_amount, govt_rebate_pct_applied FROM raw_rebates_govt
