-- market sub class totals: reference result over the raw input tables.
WITH sub AS (
    SELECT therapeutic_class, sub_class AS molecule_sub_class, country_id, month,
           CAST(SUM(total_units) AS BIGINT) AS sub_class_total_units,
           CAST(SUM(CASE WHEN is_branded THEN total_units ELSE 0 END) AS BIGINT) AS branded_only_total_units
    FROM raw_market_units
    GROUP BY therapeutic_class, sub_class, country_id, month
)
SELECT * FROM sub
