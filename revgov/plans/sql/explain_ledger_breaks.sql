-- Ledger breaks with contract accruals for deductions that the feeds lack.
WITH breaks AS MATERIALIZED (SELECT * FROM {{reconcile_with_ledger}}),
sold AS (
    SELECT s.brand_id, s.country_id, s.sale_month,
           CASE WHEN s.sale_id IN (SELECT sale_id FROM raw_rebates_govt WHERE govt_rebate_amount IS NOT NULL)
                THEN 0 ELSE COALESCE(round(s.gross_revenue * t.govt_pct, 2), 0) END AS govt,
           CASE WHEN s.sale_id IN (SELECT sale_id FROM raw_rebates_commercial WHERE commercial_rebate_amount IS NOT NULL)
                THEN 0 ELSE COALESCE(round(s.gross_revenue * t.comm_pct, 2), 0) END AS comm,
           CASE WHEN s.sale_id IN (SELECT sale_id FROM raw_chargebacks_accrual WHERE chargeback_accrued IS NOT NULL)
                THEN 0 ELSE COALESCE(round(s.gross_revenue * t.cback_pct, 2), 0) END AS cback
    FROM raw_sales s LEFT JOIN contract_terms t ON t.brand_id = s.brand_id
),
lacking AS (
    SELECT brand_id, country_id, sale_month, CAST(SUM(govt) AS DECIMAL(38,2)) AS missing_govt_rebate,
           CAST(SUM(comm) AS DECIMAL(38,2)) AS missing_commercial_rebate, CAST(SUM(cback) AS DECIMAL(38,2)) AS missing_chargeback
    FROM sold GROUP BY ALL
),
extra AS (
    SELECT brand_id, country_id, sale_month, COUNT(*) - COUNT(DISTINCT sale_id) AS extra_rows
    FROM {{fct_brand_revenue}} GROUP BY ALL
),
adjusted AS (
    SELECT brand_id, country_id, sale_month, governed_net_revenue, gl_net_revenue,
           missing_govt_rebate, missing_commercial_rebate, missing_chargeback,
           CAST(governed_net_revenue - missing_govt_rebate - missing_commercial_rebate - missing_chargeback AS DECIMAL(38,2))
               AS adjusted_net_revenue, extra_rows
    FROM breaks JOIN lacking USING (brand_id, country_id, sale_month) JOIN extra USING (brand_id, country_id, sale_month)
)
SELECT *, abs(adjusted_net_revenue - gl_net_revenue) <= 0.02 * gl_net_revenue AS explained FROM adjusted
