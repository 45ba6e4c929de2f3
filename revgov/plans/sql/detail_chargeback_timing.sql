-- detail chargeback timing: reference result over the raw input tables.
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
cls AS (
    SELECT therapeutic_class, country_id, month,
           CAST(SUM(total_units) AS BIGINT) AS total_class_units,
           CAST(SUM(CASE WHEN is_branded THEN total_units ELSE 0 END) AS BIGINT) AS branded_only_units
    FROM raw_market_units
    GROUP BY therapeutic_class, country_id, month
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
cbm AS (
    SELECT brand_id, country_id, receipt_month AS cash_month,
           SUM(chargeback_actual) AS chargeback_cash_this_month
    FROM raw_chargebacks_actual
    GROUP BY brand_id, country_id, receipt_month
),
rrm AS (
    SELECT brand_id, country_id, return_month,
           SUM(return_value) AS return_value_received_this_month
    FROM raw_returns
    GROUP BY brand_id, country_id, return_month
),
div_base AS (
    SELECT j.*, b.brand_name, b.therapeutic_class, b.sub_class,
           CAST(COALESCE(cb.chargeback_cash_this_month, 0) AS DECIMAL(38,2)) AS chargeback_cash,
           CAST(COALESCE(rm.return_value_received_this_month, 0) AS DECIMAL(38,2)) AS returns_on_return_month,
           CAST(COALESCE(m.sub_class_total_units, 0) AS BIGINT) AS sub_class_units,
           CAST(COALESCE(c.total_class_units, 0) AS BIGINT) AS total_class_units,
           CAST(COALESCE(c.branded_only_units, 0) AS BIGINT) AS branded_class_units
    FROM jsc j
    LEFT JOIN brand_lookup b ON b.brand_id = j.brand_id
    LEFT JOIN cbm cb ON cb.brand_id = j.brand_id AND cb.country_id = j.country_id AND cb.cash_month = j.sale_month
    LEFT JOIN rrm rm ON rm.brand_id = j.brand_id AND rm.country_id = j.country_id AND rm.return_month = j.sale_month
    LEFT JOIN sub m ON m.therapeutic_class = b.therapeutic_class AND m.molecule_sub_class = b.sub_class
                   AND m.country_id = j.country_id AND m.month = j.sale_month
    LEFT JOIN cls c ON c.therapeutic_class = b.therapeutic_class AND c.country_id = j.country_id
                   AND c.month = j.sale_month
),
div AS (
    SELECT v.sale_id, v.brand_id, v.brand_name, v.therapeutic_class, v.sub_class, v.country_id, v.sale_month,
           v.gross_revenue, v.paid_units_shipped, v.free_sample_units_shipped, v.govt_rebate,
           v.commercial_rebate, v.chargeback_accrual, v.chargeback_cash, v.sellthrough_units,
           v.returns_on_booking_month, v.returns_on_return_month,
           v.sub_class_units AS sub_class_market_units,
           v.branded_class_units AS branded_only_market_units,
           v.total_class_units AS total_class_market_units,
       CAST(v.gross_revenue AS DECIMAL(18,2)) AS s1_team_a_no_rebates,
       CAST((v.gross_revenue - v.govt_rebate) AS DECIMAL(38,2)) AS s1_team_b_govt_only,
       CAST((v.gross_revenue - v.govt_rebate - v.commercial_rebate) AS DECIMAL(38,2)) AS s1_team_c_govt_and_commercial,
       CAST((v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual) AS DECIMAL(38,2)) AS s1_team_d_all_deductions,
       CAST(((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_accrual) AS DECIMAL(38,2)) AS s2_accrual_basis,
       CAST(((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_cash) AS DECIMAL(38,2)) AS s2_cash_basis,
       v.paid_units_shipped AS s3_ship_in_units,
       v.sellthrough_units AS s3_sellthrough_units,
       CAST(((v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual) - v.returns_on_booking_month) AS DECIMAL(38,2)) AS s4_returns_on_booking_month,
       CAST(((v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual) - v.returns_on_return_month) AS DECIMAL(38,2)) AS s4_returns_on_return_month,
       CAST((CASE WHEN (v.sub_class_units) IS NULL OR (v.sub_class_units) = 0 OR (v.paid_units_shipped) IS NULL THEN NULL ELSE CAST(sign(CAST((v.paid_units_shipped) AS HUGEINT)) * sign(CAST((v.sub_class_units) AS HUGEINT)) * ((2 * abs(CAST((v.paid_units_shipped) AS HUGEINT)) * 10000 + abs(CAST((v.sub_class_units) AS HUGEINT))) // (2 * abs(CAST((v.sub_class_units) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END) AS DOUBLE) AS s5_market_share_sub_class,
       CAST((CASE WHEN (v.branded_class_units) IS NULL OR (v.branded_class_units) = 0 OR (v.paid_units_shipped) IS NULL THEN NULL ELSE CAST(sign(CAST((v.paid_units_shipped) AS HUGEINT)) * sign(CAST((v.branded_class_units) AS HUGEINT)) * ((2 * abs(CAST((v.paid_units_shipped) AS HUGEINT)) * 10000 + abs(CAST((v.branded_class_units) AS HUGEINT))) // (2 * abs(CAST((v.branded_class_units) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END) AS DOUBLE) AS s5_market_share_branded_only,
       CAST((CASE WHEN (v.total_class_units) IS NULL OR (v.total_class_units) = 0 OR (v.paid_units_shipped) IS NULL THEN NULL ELSE CAST(sign(CAST((v.paid_units_shipped) AS HUGEINT)) * sign(CAST((v.total_class_units) AS HUGEINT)) * ((2 * abs(CAST((v.paid_units_shipped) AS HUGEINT)) * 10000 + abs(CAST((v.total_class_units) AS HUGEINT))) // (2 * abs(CAST((v.total_class_units) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END) AS DOUBLE) AS s5_market_share_total_class,
           f.net_revenue AS governed_net_revenue,
           f.units_sold AS governed_units_sold,
           f.market_share_pct_sub_class AS governed_market_share_pct,
       CAST((CASE WHEN (least(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual))) IS NULL OR (least(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual))) = 0 OR (greatest(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual)) - least(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual))) IS NULL THEN NULL ELSE CAST(sign(CAST((greatest(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual)) - least(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual))) * 100 AS HUGEINT)) * sign(CAST((least(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual))) * 100 AS HUGEINT)) * ((2 * abs(CAST((greatest(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual)) - least(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual))) * 100 AS HUGEINT)) * 1000 + abs(CAST((least(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual))) * 100 AS HUGEINT))) // (2 * abs(CAST((least(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual))) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.1 END) AS DOUBLE) AS s1_variance_pct,
       CAST((CASE WHEN (((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_accrual)) IS NULL OR (((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_accrual)) = 0 OR (abs(((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_accrual) - ((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_cash))) IS NULL THEN NULL ELSE CAST(sign(CAST((abs(((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_accrual) - ((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_cash))) * 100 AS HUGEINT)) * sign(CAST((((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_accrual)) * 100 AS HUGEINT)) * ((2 * abs(CAST((abs(((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_accrual) - ((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_cash))) * 100 AS HUGEINT)) * 1000 + abs(CAST((((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_accrual)) * 100 AS HUGEINT))) // (2 * abs(CAST((((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_accrual)) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.1 END) AS DOUBLE) AS s2_variance_pct,
       CAST((CASE WHEN (v.paid_units_shipped) IS NULL OR (v.paid_units_shipped) = 0 OR (abs(v.paid_units_shipped - v.sellthrough_units)) IS NULL THEN NULL ELSE CAST(sign(CAST((abs(v.paid_units_shipped - v.sellthrough_units)) AS HUGEINT)) * sign(CAST((v.paid_units_shipped) AS HUGEINT)) * ((2 * abs(CAST((abs(v.paid_units_shipped - v.sellthrough_units)) AS HUGEINT)) * 1000 + abs(CAST((v.paid_units_shipped) AS HUGEINT))) // (2 * abs(CAST((v.paid_units_shipped) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.1 END) AS DOUBLE) AS s3_variance_pct,
       CAST((CASE WHEN (((v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual) - v.returns_on_booking_month)) IS NULL OR (((v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual) - v.returns_on_booking_month)) = 0 OR (abs(((v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual) - v.returns_on_booking_month) - ((v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual) - v.returns_on_return_month))) IS NULL THEN NULL ELSE CAST(sign(CAST((abs(((v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual) - v.returns_on_booking_month) - ((v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual) - v.returns_on_return_month))) * 100 AS HUGEINT)) * sign(CAST((((v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual) - v.returns_on_booking_month)) * 100 AS HUGEINT)) * ((2 * abs(CAST((abs(((v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual) - v.returns_on_booking_month) - ((v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual) - v.returns_on_return_month))) * 100 AS HUGEINT)) * 1000 + abs(CAST((((v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual) - v.returns_on_booking_month)) * 100 AS HUGEINT))) // (2 * abs(CAST((((v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual) - v.returns_on_booking_month)) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.1 END) AS DOUBLE) AS s4_variance_pct,
       CAST(round(COALESCE(greatest((CASE WHEN (v.sub_class_units) IS NULL OR (v.sub_class_units) = 0 OR (v.paid_units_shipped) IS NULL THEN NULL ELSE CAST(sign(CAST((v.paid_units_shipped) AS HUGEINT)) * sign(CAST((v.sub_class_units) AS HUGEINT)) * ((2 * abs(CAST((v.paid_units_shipped) AS HUGEINT)) * 10000 + abs(CAST((v.sub_class_units) AS HUGEINT))) // (2 * abs(CAST((v.sub_class_units) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END), (CASE WHEN (v.branded_class_units) IS NULL OR (v.branded_class_units) = 0 OR (v.paid_units_shipped) IS NULL THEN NULL ELSE CAST(sign(CAST((v.paid_units_shipped) AS HUGEINT)) * sign(CAST((v.branded_class_units) AS HUGEINT)) * ((2 * abs(CAST((v.paid_units_shipped) AS HUGEINT)) * 10000 + abs(CAST((v.branded_class_units) AS HUGEINT))) // (2 * abs(CAST((v.branded_class_units) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END), (CASE WHEN (v.total_class_units) IS NULL OR (v.total_class_units) = 0 OR (v.paid_units_shipped) IS NULL THEN NULL ELSE CAST(sign(CAST((v.paid_units_shipped) AS HUGEINT)) * sign(CAST((v.total_class_units) AS HUGEINT)) * ((2 * abs(CAST((v.paid_units_shipped) AS HUGEINT)) * 10000 + abs(CAST((v.total_class_units) AS HUGEINT))) // (2 * abs(CAST((v.total_class_units) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END)), 0) - COALESCE(least((CASE WHEN (v.sub_class_units) IS NULL OR (v.sub_class_units) = 0 OR (v.paid_units_shipped) IS NULL THEN NULL ELSE CAST(sign(CAST((v.paid_units_shipped) AS HUGEINT)) * sign(CAST((v.sub_class_units) AS HUGEINT)) * ((2 * abs(CAST((v.paid_units_shipped) AS HUGEINT)) * 10000 + abs(CAST((v.sub_class_units) AS HUGEINT))) // (2 * abs(CAST((v.sub_class_units) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END), (CASE WHEN (v.branded_class_units) IS NULL OR (v.branded_class_units) = 0 OR (v.paid_units_shipped) IS NULL THEN NULL ELSE CAST(sign(CAST((v.paid_units_shipped) AS HUGEINT)) * sign(CAST((v.branded_class_units) AS HUGEINT)) * ((2 * abs(CAST((v.paid_units_shipped) AS HUGEINT)) * 10000 + abs(CAST((v.branded_class_units) AS HUGEINT))) // (2 * abs(CAST((v.branded_class_units) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END), (CASE WHEN (v.total_class_units) IS NULL OR (v.total_class_units) = 0 OR (v.paid_units_shipped) IS NULL THEN NULL ELSE CAST(sign(CAST((v.paid_units_shipped) AS HUGEINT)) * sign(CAST((v.total_class_units) AS HUGEINT)) * ((2 * abs(CAST((v.paid_units_shipped) AS HUGEINT)) * 10000 + abs(CAST((v.total_class_units) AS HUGEINT))) // (2 * abs(CAST((v.total_class_units) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END)), 0), 1) AS DOUBLE) AS s5_market_share_spread_pp
    FROM div_base v
    JOIN fct f ON f.sale_id = v.sale_id
)
SELECT brand_name, country_id, strftime(sale_month, '%Y-%m') AS month,
       CAST(round(s2_accrual_basis, 0) AS DECIMAL(38,0)) AS accrual_basis,
       CAST(round(s2_cash_basis, 0) AS DECIMAL(38,0)) AS cash_basis,
       CAST(round(governed_net_revenue, 0) AS DECIMAL(38,0)) AS governed_net_revenue,
       s2_variance_pct AS variance_pct
FROM div
WHERE brand_name IS NOT NULL
ORDER BY sale_month ASC NULLS LAST, brand_name ASC NULLS LAST, country_id ASC NULLS LAST
