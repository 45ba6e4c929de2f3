-- stg rebates commercial: reference result over the raw input tables.
SELECT rebate_id, sale_id, brand_id, country_id, rebate_month, commercial_rebate_amount, commercial_rebate_pct_applied FROM raw_rebates_commercial
