-- dim brands: reference result over the raw input tables.
SELECT s.brand_id, b.brand_name, b.therapeutic_class, b.sub_class, b.molecule
FROM (SELECT DISTINCT brand_id FROM raw_sales) s
LEFT JOIN brand_lookup b ON b.brand_id = s.brand_id
