-- check suite: reference result over the raw input tables.
WITH ret AS (
    SELECT sale_id,
           SUM(return_value) AS total_return_value,
           CAST(SUM(return_units) AS BIGINT) AS total_return_units
    FROM raw_returns
    GROUP BY sale_id
),
jsc AS (
    SELECT s.sale_id, s.brand_id, s.country_id, s.sale_month, s.gross_revenue,
           s.paid_units_shipped, s.free_sample_units_shipped, s.net_price_per_unit,
           CAST(COALESCE(g.govt_rebate_amount, 0) AS DECIMAL(18,2)) AS govt_rebate,
           CAST(COALESCE(c.commercial_rebate_amount, 0) AS DECIMAL(18,2)) AS commercial_rebate,
           CAST(COALESCE(a.chargeback_accrued, 0) AS DECIMAL(18,2)) AS chargeback_accrual,
           CAST(COALESCE(r.total_return_value, 0) AS DECIMAL(38,2)) AS returns_on_booking_month,
           CAST(COALESCE(r.total_return_units, 0) AS BIGINT) AS return_units,
           COALESCE(st.units_sold_to_pharmacy, s.paid_units_shipped) AS sellthrough_units
    FROM raw_sales s
    LEFT JOIN raw_rebates_govt g ON g.sale_id = s.sale_id
    LEFT JOIN raw_rebates_commercial c ON c.sale_id = s.sale_id
    LEFT JOIN raw_chargebacks_accrual a ON a.sale_id = s.sale_id
    LEFT JOIN raw_distributor_sellthrough st ON st.sale_id = s.sale_id
    LEFT JOIN ret r ON r.sale_id = s.sale_id
),
sub AS (
    SELECT therapeutic_class, sub_class AS molecule_sub_class, country_id, month,
           CAST(SUM(total_units) AS BIGINT) AS sub_class_total_units,
           CAST(SUM(CASE WHEN is_branded THEN total_units ELSE 0 END) AS BIGINT) AS branded_only_total_units
    FROM raw_market_units
    GROUP BY therapeutic_class, sub_class, country_id, month
),
g2n AS (
    SELECT j.*,
           CAST(j.govt_rebate + j.commercial_rebate + j.chargeback_accrual + j.returns_on_booking_month
                AS DECIMAL(38,2)) AS total_deductions,
           CAST(j.gross_revenue - (j.govt_rebate + j.commercial_rebate + j.chargeback_accrual
                + j.returns_on_booking_month) AS DECIMAL(38,2)) AS net_revenue
    FROM jsc j
),
fct AS (
    SELECT x.sale_id, x.brand_id, x.country_id, x.sale_month,
           x.paid_units_shipped AS units_sold,
           x.free_sample_units_shipped AS free_sample_units,
           x.sellthrough_units AS units_sellthrough,
           x.gross_revenue, x.net_price_per_unit,
           x.govt_rebate AS govt_rebate_amount,
           x.commercial_rebate AS commercial_rebate_amount,
           x.chargeback_accrual AS chargeback_accrued,
           x.returns_on_booking_month, x.return_units, x.net_revenue, x.total_deductions,
           b.brand_name, b.therapeutic_class, b.sub_class,
           CAST(COALESCE(m.sub_class_total_units, 0) AS BIGINT) AS sub_class_total_units,
           CAST(COALESCE(m.branded_only_total_units, 0) AS BIGINT) AS branded_only_total_units,
           CAST((CASE WHEN (COALESCE(m.sub_class_total_units, 0)) IS NULL OR (COALESCE(m.sub_class_total_units, 0)) = 0 OR (x.paid_units_shipped) IS NULL THEN NULL ELSE CAST(sign(CAST((x.paid_units_shipped) AS HUGEINT)) * sign(CAST((COALESCE(m.sub_class_total_units, 0)) AS HUGEINT)) * ((2 * abs(CAST((x.paid_units_shipped) AS HUGEINT)) * 10000 + abs(CAST((COALESCE(m.sub_class_total_units, 0)) AS HUGEINT))) // (2 * abs(CAST((COALESCE(m.sub_class_total_units, 0)) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END) AS DOUBLE) AS market_share_pct_sub_class,
           CAST((CASE WHEN (COALESCE(m.branded_only_total_units, 0)) IS NULL OR (COALESCE(m.branded_only_total_units, 0)) = 0 OR (x.paid_units_shipped) IS NULL THEN NULL ELSE CAST(sign(CAST((x.paid_units_shipped) AS HUGEINT)) * sign(CAST((COALESCE(m.branded_only_total_units, 0)) AS HUGEINT)) * ((2 * abs(CAST((x.paid_units_shipped) AS HUGEINT)) * 10000 + abs(CAST((COALESCE(m.branded_only_total_units, 0)) AS HUGEINT))) // (2 * abs(CAST((COALESCE(m.branded_only_total_units, 0)) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END) AS DOUBLE) AS market_share_pct_branded_only,
           CAST((CASE WHEN (x.gross_revenue) IS NULL OR (x.gross_revenue) = 0 OR (x.net_revenue) IS NULL THEN NULL ELSE CAST(sign(CAST((x.net_revenue) * 100 AS HUGEINT)) * sign(CAST((x.gross_revenue) * 100 AS HUGEINT)) * ((2 * abs(CAST((x.net_revenue) * 100 AS HUGEINT)) * 10000 + abs(CAST((x.gross_revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((x.gross_revenue) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END) AS DOUBLE) AS net_revenue_margin_pct
    FROM g2n x
    LEFT JOIN brand_lookup b ON b.brand_id = x.brand_id
    LEFT JOIN sub m
      ON m.therapeutic_class = b.therapeutic_class AND m.molecule_sub_class = b.sub_class
     AND m.country_id = x.country_id AND m.month = x.sale_month
),
gl AS (
    SELECT brand_id, country_id, CAST(strptime(gl_month, '%Y-%m-%d') AS DATE) AS gl_month, gl_gross_revenue, gl_net_revenue
    FROM finance_gl
),
grain AS (
    SELECT brand_id, country_id, sale_month, SUM(net_revenue) AS governed_net_revenue
    FROM fct GROUP BY brand_id, country_id, sale_month
),
jl AS (
    SELECT g.brand_id, g.country_id, g.sale_month, g.governed_net_revenue, l.gl_net_revenue,
           CASE WHEN l.gl_net_revenue = 0 THEN NULL
                ELSE CAST(abs(g.governed_net_revenue - l.gl_net_revenue) AS DOUBLE) / CAST(l.gl_net_revenue AS DOUBLE) END AS variance_pct
    FROM grain g JOIN gl l ON l.brand_id = g.brand_id AND l.country_id = g.country_id AND l.gl_month = g.sale_month
),
suite AS (
SELECT 'not_null' AS "check", 'sale_id' AS "column", CAST(count(*) FILTER (WHERE sale_id IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL
SELECT 'not_null' AS "check", 'brand_id' AS "column", CAST(count(*) FILTER (WHERE brand_id IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL
SELECT 'not_null' AS "check", 'country_id' AS "column", CAST(count(*) FILTER (WHERE country_id IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL
SELECT 'not_null' AS "check", 'sale_month' AS "column", CAST(count(*) FILTER (WHERE sale_month IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL
SELECT 'not_null' AS "check", 'gross_revenue' AS "column", CAST(count(*) FILTER (WHERE gross_revenue IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL
SELECT 'not_null' AS "check", 'net_revenue' AS "column", CAST(count(*) FILTER (WHERE net_revenue IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL
SELECT 'not_null' AS "check", 'units_sold' AS "column", CAST(count(*) FILTER (WHERE units_sold IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL
SELECT 'not_null' AS "check", 'market_share_pct_sub_class' AS "column", CAST(count(*) FILTER (WHERE market_share_pct_sub_class IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL
SELECT 'unique', 'sale_id', CAST(count(*) AS BIGINT) FROM (SELECT sale_id FROM fct WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1)
UNION ALL
SELECT 'accepted_values', 'brand_id', CAST(count(DISTINCT brand_id) AS BIGINT) FROM fct WHERE brand_id NOT IN (SELECT brand_id FROM brand_lookup WHERE brand_id IS NOT NULL)
UNION ALL
SELECT 'accepted_values', 'country_id', CAST(count(DISTINCT country_id) AS BIGINT) FROM fct WHERE country_id NOT IN (SELECT country_id FROM country_lookup WHERE country_id IS NOT NULL)
UNION ALL
SELECT 'reconcile_with_ledger', 'net_revenue', CAST(count(*) AS BIGINT) FROM jl WHERE gl_net_revenue > 0 AND abs(governed_net_revenue - gl_net_revenue) > 0.02 * gl_net_revenue)
SELECT "check", "column", failures, failures = 0 AS passed FROM suite
