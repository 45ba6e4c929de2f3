-- table row counts: reference result over the raw input tables.
SELECT 'raw_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_sales
UNION ALL SELECT 'raw_rebates_govt' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_rebates_govt
UNION ALL SELECT 'raw_rebates_commercial' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_rebates_commercial
UNION ALL SELECT 'raw_chargebacks_accrual' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_chargebacks_accrual
UNION ALL SELECT 'raw_chargebacks_actual' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_chargebacks_actual
UNION ALL SELECT 'raw_distributor_sellthrough' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_distributor_sellthrough
UNION ALL SELECT 'raw_returns' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_returns
UNION ALL SELECT 'raw_market_units' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_market_units
UNION ALL SELECT 'finance_gl' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM finance_gl
UNION ALL SELECT 'brand_lookup' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM brand_lookup
UNION ALL SELECT 'country_lookup' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM country_lookup
UNION ALL SELECT 'contract_terms' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM contract_terms
