-- returns by return month: reference result over the raw input tables.
WITH rrm AS (
    SELECT brand_id, country_id, return_month,
           SUM(return_value) AS return_value_received_this_month
    FROM raw_returns
    GROUP BY brand_id, country_id, return_month
)
SELECT * FROM rrm
