-- Runs of months with shipments and pharmacy sales moving in opposite directions.
WITH monthly AS (
    SELECT brand_id, country_id, month, SUM(units_shipped_to_distributor) AS shipped, SUM(units_sold_to_pharmacy) AS sold
    FROM raw_distributor_sellthrough GROUP BY ALL
),
moved AS (
    SELECT m.*, m.shipped - p.shipped AS d_shipped, m.sold - p.sold AS d_sold
    FROM monthly m JOIN monthly p
      ON p.brand_id = m.brand_id AND p.country_id = m.country_id AND p.month = m.month - INTERVAL 1 MONTH
),
conflicts AS (
    SELECT *, CASE WHEN d_shipped > 0 THEN 'shipments_up_demand_down' ELSE 'shipments_down_demand_up' END AS signal
    FROM moved WHERE (d_shipped > 0 AND d_sold < 0) OR (d_shipped < 0 AND d_sold > 0)
),
starts AS (
    SELECT c.*, NOT EXISTS (FROM conflicts p WHERE p.brand_id = c.brand_id AND p.country_id = c.country_id
                            AND p.signal = c.signal AND p.month = c.month - INTERVAL 1 MONTH) AS begins
    FROM conflicts c
),
runs AS (
    SELECT *, SUM(CAST(begins AS INT)) OVER (PARTITION BY brand_id, country_id ORDER BY month) AS run FROM starts
)
SELECT brand_id, country_id, signal, MIN(month) AS first_month, MAX(month) AS last_month, COUNT(*) AS months,
       CAST(SUM(d_shipped) AS BIGINT) AS shipped_change, CAST(SUM(d_sold) AS BIGINT) AS sold_change,
       CAST(SUM(shipped - sold) AS BIGINT) AS stock_change
FROM runs GROUP BY brand_id, country_id, signal, run
