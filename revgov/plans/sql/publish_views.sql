-- publish views: reference result over the raw input tables.
SELECT 'stg_sales' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_sales
UNION ALL SELECT 'stg_rebates_govt' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_rebates_govt
UNION ALL SELECT 'stg_rebates_commercial' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_rebates_commercial
UNION ALL SELECT 'stg_chargebacks_accrual' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_chargebacks_accrual
UNION ALL SELECT 'stg_chargebacks_actual' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_chargebacks_actual
UNION ALL SELECT 'stg_returns' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_returns
UNION ALL SELECT 'stg_sellthrough' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_distributor_sellthrough
