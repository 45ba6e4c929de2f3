-- Change in net revenue on a year earlier, split by volume, price and deductions (amounts in cents inside).
WITH quarters AS (
    SELECT brand_id, country_id, CAST(date_trunc('quarter', sale_month) AS DATE) AS q, CAST(COALESCE(SUM(units_sold), 0) AS HUGEINT) AS u,
           CAST(SUM(gross_revenue) * 100 AS HUGEINT) AS g, CAST(SUM(net_revenue) * 100 AS HUGEINT) AS n
    FROM {{fct_brand_revenue}} WHERE gross_revenue IS NOT NULL GROUP BY ALL
),
span AS (SELECT MIN(q) + INTERVAL 1 YEAR AS first, MAX(q) AS last FROM quarters),
listed AS (
    SELECT brand_id, country_id, q FROM quarters UNION SELECT brand_id, country_id, CAST(q + INTERVAL 1 YEAR AS DATE) FROM quarters
),
both_years AS (
    SELECT l.*, COALESCE(c.u, 0) AS u1, COALESCE(c.g, 0) AS g1, COALESCE(c.n, 0) AS n1,
           COALESCE(p.u, 0) AS u0, COALESCE(p.g, 0) AS g0, COALESCE(p.n, 0) AS n0
    FROM listed l LEFT JOIN quarters c USING (brand_id, country_id, q)
    LEFT JOIN quarters p ON p.brand_id = l.brand_id AND p.country_id = l.country_id AND p.q + INTERVAL 1 YEAR = l.q
    WHERE l.q BETWEEN (SELECT first FROM span) AND (SELECT last FROM span)
),
carried AS (
    SELECT *, u0 > 0 AND g0 > 0 AND u1 > 0 AND g1 > 0 AS compared,
           CASE WHEN u0 > 0 THEN sign(n0) * ((2 * abs(n0) * u1 + u0) // (2 * u0)) END AS v,
           CASE WHEN g0 > 0 THEN sign(n0) * ((2 * abs(n0) * g1 + g0) // (2 * g0)) END AS p
    FROM both_years
)
SELECT brand_id, country_id, q AS quarter_start,
       CAST(CAST(n0 AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) AS prior_net_revenue,
       CAST(CAST(n1 AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) AS net_revenue,
       CAST(CAST(n1 - n0 AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) AS change,
       CAST(CAST(CASE WHEN compared THEN v - n0 ELSE 0 END AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) AS volume_effect,
       CAST(CAST(CASE WHEN compared THEN p - v ELSE 0 END AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) AS price_effect,
       CAST(CAST(CASE WHEN compared THEN n1 - p ELSE 0 END AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) AS deduction_effect,
       CAST(CAST(CASE WHEN compared THEN 0 ELSE n1 - n0 END AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) AS start_stop_effect
FROM carried
