-- market class totals: reference result over the raw input tables.
WITH cls AS (
    SELECT therapeutic_class, country_id, month,
           CAST(SUM(total_units) AS BIGINT) AS total_class_units,
           CAST(SUM(CASE WHEN is_branded THEN total_units ELSE 0 END) AS BIGINT) AS branded_only_units
    FROM raw_market_units
    GROUP BY therapeutic_class, country_id, month
)
SELECT * FROM cls
