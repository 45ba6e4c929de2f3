-- Fact rows with the checks that they fail.
WITH fct AS MATERIALIZED (SELECT * FROM {{fct_brand_revenue}}),
breaks AS MATERIALIZED (SELECT DISTINCT brand_id, country_id, sale_month FROM {{reconcile_with_ledger}}),
repeated AS (SELECT sale_id FROM fct GROUP BY sale_id HAVING COUNT(*) > 1),
checked AS (
    SELECT f.*, concat_ws(',',
        CASE WHEN f.sale_id IS NULL THEN 'not_null:sale_id' END,
        CASE WHEN f.brand_id IS NULL THEN 'not_null:brand_id' END,
        CASE WHEN f.country_id IS NULL THEN 'not_null:country_id' END,
        CASE WHEN f.sale_month IS NULL THEN 'not_null:sale_month' END,
        CASE WHEN f.gross_revenue IS NULL THEN 'not_null:gross_revenue' END,
        CASE WHEN f.net_revenue IS NULL THEN 'not_null:net_revenue' END,
        CASE WHEN f.units_sold IS NULL THEN 'not_null:units_sold' END,
        CASE WHEN f.market_share_pct_sub_class IS NULL THEN 'not_null:market_share_pct_sub_class' END,
        CASE WHEN f.sale_id IN (SELECT sale_id FROM repeated) THEN 'unique:sale_id' END,
        CASE WHEN f.brand_id NOT IN (SELECT brand_id FROM brand_lookup) THEN 'accepted_values:brand_id' END,
        CASE WHEN f.country_id NOT IN (SELECT country_id FROM country_lookup) THEN 'accepted_values:country_id' END,
        CASE WHEN b.brand_id IS NOT NULL THEN 'reconcile_with_ledger' END) AS failed_checks
    FROM fct f LEFT JOIN breaks b USING (brand_id, country_id, sale_month)
)
SELECT sale_id, brand_id, country_id, sale_month, net_revenue, failed_checks, failed_checks = '' AS certified FROM checked
