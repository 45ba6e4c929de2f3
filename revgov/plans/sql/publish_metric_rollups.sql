-- Seven summed metrics in every combination of product level, country and grain.
WITH fct AS MATERIALIZED (SELECT * FROM {{fct_brand_revenue}}),
levels AS (
    SELECT 'all' AS dimension, NULL AS dimension_value, * FROM fct
    UNION ALL SELECT 'therapeutic_class', therapeutic_class, * FROM fct
    UNION ALL SELECT 'sub_class', sub_class, * FROM fct
    UNION ALL SELECT 'brand_id', brand_id, * FROM fct
    UNION ALL SELECT 'brand_name', brand_name, * FROM fct
),
placed AS (
    SELECT l.dimension, l.dimension_value, c.by_country, CASE WHEN c.by_country THEN l.country_id END AS country_id,
           g.grain, CAST(date_trunc(g.grain, l.sale_month) AS DATE) AS metric_time,
           gross_revenue, net_revenue, total_deductions, units_sold, sub_class_total_units, return_units, free_sample_units
    FROM levels l, (VALUES (false), (true)) c(by_country), (VALUES ('month'), ('quarter'), ('year')) g(grain)
)
SELECT dimension, dimension_value, by_country, country_id, grain, metric_time,
       CAST(SUM(gross_revenue) AS DECIMAL(38,2)) AS revenue_gross,
       CAST(SUM(net_revenue) AS DECIMAL(38,2)) AS net_revenue,
       CAST(SUM(total_deductions) AS DECIMAL(38,2)) AS total_deductions,
       CAST(SUM(units_sold) AS BIGINT) AS units_sold,
       CAST(SUM(sub_class_total_units) AS BIGINT) AS market_denominator_units,
       CAST(SUM(return_units) AS BIGINT) AS return_units,
       CAST(SUM(free_sample_units) AS BIGINT) AS free_sample_units
FROM placed GROUP BY ALL
