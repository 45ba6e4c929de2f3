-- brand summary: reference result over the raw input tables.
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
rpt AS (
    SELECT f.sale_id, f.brand_id, f.brand_name, f.therapeutic_class, f.sub_class, f.country_id,
           k.country_name, k.region, f.sale_month,
           CAST(round(f.gross_revenue, 0) AS DECIMAL(38,0)) AS gross_revenue,
           CAST(round(f.govt_rebate_amount, 0) AS DECIMAL(38,0)) AS govt_rebate_deduction,
           CAST(round(f.commercial_rebate_amount, 0) AS DECIMAL(38,0)) AS commercial_rebate_deduction,
           CAST(round(f.chargeback_accrued, 0) AS DECIMAL(38,0)) AS chargeback_deduction,
           CAST(round(f.returns_on_booking_month, 0) AS DECIMAL(38,0)) AS returns_deduction,
           CAST(round(f.total_deductions, 0) AS DECIMAL(38,0)) AS total_deductions,
           CAST(round(f.net_revenue, 0) AS DECIMAL(38,0)) AS net_revenue,
           CAST(round(CAST(f.net_revenue_margin_pct AS DECIMAL(20,2)), 1) AS DOUBLE) AS net_revenue_margin_pct,
           f.units_sold AS units_sold_ship_in, f.free_sample_units,
           f.units_sellthrough AS units_sold_sellthrough, f.return_units,
           f.sub_class_total_units AS market_denominator_units,
           f.market_share_pct_sub_class AS market_share_pct,
           f.market_share_pct_branded_only
    FROM fct f
    LEFT JOIN country_lookup k ON k.country_id = f.country_id
)
SELECT brand_name,
       (CASE WHEN SUM(gross_revenue) IS NULL THEN NULL ELSE CAST(CAST(sign(CAST(SUM(gross_revenue) AS HUGEINT)) * ((2 * abs(CAST(SUM(gross_revenue) AS HUGEINT)) * 100 + 1000000) // 2000000) AS DECIMAL(38,0)) * 0.01 AS DOUBLE) END) AS gross_revenue_millions,
       (CASE WHEN SUM(net_revenue) IS NULL THEN NULL ELSE CAST(CAST(sign(CAST(SUM(net_revenue) AS HUGEINT)) * ((2 * abs(CAST(SUM(net_revenue) AS HUGEINT)) * 100 + 1000000) // 2000000) AS DECIMAL(38,0)) * 0.01 AS DOUBLE) END) AS net_revenue_millions,
       (CASE WHEN COUNT(net_revenue_margin_pct) = 0 THEN NULL ELSE CAST(CAST(sign(CAST(SUM(CAST(net_revenue_margin_pct AS DECIMAL(20,1)) * 10) AS HUGEINT)) * ((2 * abs(CAST(SUM(CAST(net_revenue_margin_pct AS DECIMAL(20,1)) * 10) AS HUGEINT)) * 10 + CAST(COUNT(net_revenue_margin_pct) AS HUGEINT) * 10) // (2 * CAST(COUNT(net_revenue_margin_pct) AS HUGEINT) * 10)) AS DECIMAL(38,0)) * 0.1 AS DOUBLE) END) AS avg_margin_pct,
       CAST(SUM(units_sold_ship_in) AS BIGINT) AS total_units_sold,
       (CASE WHEN COUNT(market_share_pct) = 0 THEN NULL ELSE CAST(CAST(sign(CAST(SUM(CAST(market_share_pct AS DECIMAL(20,2)) * 100) AS HUGEINT)) * ((2 * abs(CAST(SUM(CAST(market_share_pct AS DECIMAL(20,2)) * 100) AS HUGEINT)) * 10 + CAST(COUNT(market_share_pct) AS HUGEINT) * 100) // (2 * CAST(COUNT(market_share_pct) AS HUGEINT) * 100)) AS DECIMAL(38,0)) * 0.1 AS DOUBLE) END) AS avg_market_share_pct
FROM rpt
WHERE brand_name IS NOT NULL
GROUP BY brand_name
ORDER BY brand_name
