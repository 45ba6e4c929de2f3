-- value units: reference result over the raw input tables.
WITH rec AS (
    SELECT 'sale' AS kind, sale_id AS record_id, brand_id, country_id, sale_month AS month, paid_units_shipped AS units FROM raw_sales
    UNION ALL
    SELECT 'return', return_id, brand_id, country_id, original_sale_month, return_units FROM raw_returns
)
SELECT r.kind, r.record_id, 'S-' || r.brand_id || '-' || r.country_id || '-' || strftime(r.month, '%Y%m') AS sale_key,
       r.units, CAST(round(CAST(r.units AS DECIMAL(20,0)) * t.net_price, 2) AS DECIMAL(38,2)) AS value
FROM rec r LEFT JOIN contract_terms t ON t.brand_id = r.brand_id
