-- returns by booking month: reference result over the raw input tables.
WITH ret AS (
    SELECT sale_id,
           SUM(return_value) AS total_return_value,
           CAST(SUM(return_units) AS BIGINT) AS total_return_units
    FROM raw_returns
    GROUP BY sale_id
)
SELECT sale_id, total_return_value, total_return_units FROM ret
