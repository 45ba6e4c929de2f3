-- inventory rollforward: reference result over the raw input tables.
WITH m AS (
    SELECT brand_id, country_id, month,
           CAST(COALESCE(SUM(units_shipped_to_distributor), 0) AS BIGINT) AS shipped,
           CAST(COALESCE(SUM(units_sold_to_pharmacy), 0) AS BIGINT) AS sold
    FROM raw_distributor_sellthrough GROUP BY brand_id, country_id, month
), r AS (
    SELECT *, CAST(SUM(shipped - sold) OVER (PARTITION BY brand_id, country_id ORDER BY month
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS closing_units
    FROM m
)
SELECT brand_id, country_id, month, shipped, sold,
       closing_units - shipped + sold AS opening_units,
       closing_units + sold AS available_units,
       closing_units
FROM r
