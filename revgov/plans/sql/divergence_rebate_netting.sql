-- divergence rebate netting: reference result over the raw input tables.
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
       CAST(v.gross_revenue AS DECIMAL(18,2)) AS s1_team_a_no_rebates,
       CAST((v.gross_revenue - v.govt_rebate) AS DECIMAL(38,2)) AS s1_team_b_govt_only,
       CAST((v.gross_revenue - v.govt_rebate - v.commercial_rebate) AS DECIMAL(38,2)) AS s1_team_c_govt_and_commercial,
       CAST((v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual) AS DECIMAL(38,2)) AS s1_team_d_all_deductions,
       CAST((CASE WHEN (least(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual))) IS NULL OR (least(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual))) = 0 OR (greatest(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual)) - least(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual))) IS NULL THEN NULL ELSE CAST(sign(CAST((greatest(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual)) - least(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual))) * 100 AS HUGEINT)) * sign(CAST((least(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual))) * 100 AS HUGEINT)) * ((2 * abs(CAST((greatest(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual)) - least(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual))) * 100 AS HUGEINT)) * 1000 + abs(CAST((least(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual))) * 100 AS HUGEINT))) // (2 * abs(CAST((least(v.gross_revenue, (v.gross_revenue - v.govt_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate), (v.gross_revenue - v.govt_rebate - v.commercial_rebate - v.chargeback_accrual))) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.1 END) AS DOUBLE) AS s1_variance_pct
FROM jsc v
