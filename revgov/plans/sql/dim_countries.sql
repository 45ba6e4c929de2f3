-- dim countries: reference result over the raw input tables.
SELECT s.country_id, c.country_name, c.currency, c.region
FROM (SELECT DISTINCT country_id FROM raw_sales) s
LEFT JOIN country_lookup c ON c.country_id = s.country_id
