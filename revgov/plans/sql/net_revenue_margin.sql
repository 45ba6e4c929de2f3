-- net revenue margin: reference result over the raw input tables.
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
g2n AS (
    SELECT j.*,
           CAST(j.govt_rebate + j.commercial_rebate + j.chargeback_accrual + j.returns_on_booking_month
                AS DECIMAL(38,2)) AS total_deductions,
           CAST(j.gross_revenue - (j.govt_rebate + j.commercial_rebate + j.chargeback_accrual
                + j.returns_on_booking_month) AS DECIMAL(38,2)) AS net_revenue
    FROM jsc j
)
SELECT sale_id, gross_revenue, net_revenue, CAST((CASE WHEN (gross_revenue) IS NULL OR (gross_revenue) = 0 OR (net_revenue) IS NULL THEN NULL ELSE CAST(sign(CAST((net_revenue) * 100 AS HUGEINT)) * sign(CAST((gross_revenue) * 100 AS HUGEINT)) * ((2 * abs(CAST((net_revenue) * 100 AS HUGEINT)) * 10000 + abs(CAST((gross_revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((gross_revenue) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END) AS DOUBLE) AS net_revenue_margin_pct FROM g2n
