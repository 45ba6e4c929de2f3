-- divergence sellthrough: reference result over the raw input tables.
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
)
SELECT v.sale_id, v.brand_id, v.country_id, v.sale_month,
       v.paid_units_shipped AS s3_ship_in_units,
       v.sellthrough_units AS s3_sellthrough_units,
       CAST((CASE WHEN (v.paid_units_shipped) IS NULL OR (v.paid_units_shipped) = 0 OR (abs(v.paid_units_shipped - v.sellthrough_units)) IS NULL THEN NULL ELSE CAST(sign(CAST((abs(v.paid_units_shipped - v.sellthrough_units)) AS HUGEINT)) * sign(CAST((v.paid_units_shipped) AS HUGEINT)) * ((2 * abs(CAST((abs(v.paid_units_shipped - v.sellthrough_units)) AS HUGEINT)) * 1000 + abs(CAST((v.paid_units_shipped) AS HUGEINT))) // (2 * abs(CAST((v.paid_units_shipped) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.1 END) AS DOUBLE) AS s3_variance_pct
FROM jsc v
