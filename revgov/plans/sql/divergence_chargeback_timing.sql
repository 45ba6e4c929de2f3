-- divergence chargeback timing: reference result over the raw input tables.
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
ev AS (
    SELECT j.*, CAST(COALESCE(cb.chargeback_cash_this_month, 0) AS DECIMAL(38,2)) AS chargeback_cash
    FROM jsc j LEFT JOIN cbm cb ON cb.brand_id = j.brand_id AND cb.country_id = j.country_id AND cb.cash_month = j.sale_month
)
SELECT v.sale_id, v.brand_id, v.country_id, v.sale_month,
       CAST(((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_accrual) AS DECIMAL(38,2)) AS s2_accrual_basis,
       CAST(((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_cash) AS DECIMAL(38,2)) AS s2_cash_basis,
       CAST((CASE WHEN (((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_accrual)) IS NULL OR (((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_accrual)) = 0 OR (abs(((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_accrual) - ((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_cash))) IS NULL THEN NULL ELSE CAST(sign(CAST((abs(((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_accrual) - ((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_cash))) * 100 AS HUGEINT)) * sign(CAST((((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_accrual)) * 100 AS HUGEINT)) * ((2 * abs(CAST((abs(((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_accrual) - ((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_cash))) * 100 AS HUGEINT)) * 1000 + abs(CAST((((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_accrual)) * 100 AS HUGEINT))) // (2 * abs(CAST((((v.gross_revenue - v.govt_rebate - v.commercial_rebate) - v.chargeback_accrual)) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.1 END) AS DOUBLE) AS s2_variance_pct
FROM ev v
