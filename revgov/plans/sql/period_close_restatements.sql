-- Net revenue per country and sale month, each close with the returns loaded before its end.
WITH fct AS MATERIALIZED (SELECT * FROM {{fct_brand_revenue}}),
ret AS (
    SELECT sale_id, CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) AS loaded_month, return_value
    FROM (SELECT sale_id, CAST(loaded_at AS TIMESTAMPTZ) AS loaded_at, return_value FROM raw_returns)
),
closes AS (
    SELECT country_id, sale_month, CAST(unnest(generate_series(sale_month,
           greatest(sale_month, (SELECT MAX(loaded_month) FROM ret)), INTERVAL 1 MONTH)) AS DATE) AS close_month
    FROM (SELECT DISTINCT country_id, sale_month FROM fct)
),
known AS (
    SELECT c.close_month, r.sale_id, SUM(r.return_value) AS returned
    FROM (SELECT DISTINCT close_month FROM closes) c JOIN ret r ON r.loaded_month <= c.close_month
    GROUP BY c.close_month, r.sale_id
),
figures AS (
    SELECT c.country_id, c.sale_month, c.close_month,
           CAST(SUM(f.net_revenue + f.returns_on_booking_month - COALESCE(k.returned, 0)) AS DECIMAL(38,2)) AS net_revenue
    FROM closes c JOIN fct f ON f.country_id = c.country_id AND f.sale_month = c.sale_month
    LEFT JOIN known k ON k.close_month = c.close_month AND k.sale_id = f.sale_id
    GROUP BY c.country_id, c.sale_month, c.close_month
)
SELECT *, CAST(net_revenue - lag(net_revenue) OVER w AS DECIMAL(38,2)) AS restated_by,
       CAST(net_revenue - first_value(net_revenue) OVER w AS DECIMAL(38,2)) AS restated_since_first
FROM figures WINDOW w AS (PARTITION BY country_id, sale_month ORDER BY close_month)
