-- join dimensions: reference result over the raw input tables.
SELECT s.sale_id, s.brand_id, s.country_id, s.sale_month, b.brand_name, b.therapeutic_class, b.sub_class,
       c.country_name, c.region
FROM raw_sales s
LEFT JOIN brand_lookup b ON b.brand_id = s.brand_id
LEFT JOIN country_lookup c ON c.country_id = s.country_id
