-- accrue deductions: reference result over the raw input tables.
SELECT s.sale_id, s.brand_id, s.gross_revenue,
       CAST(round(s.gross_revenue * t.govt_pct, 2) AS DECIMAL(38,2)) AS govt_rebate_accrued,
       CAST(round(s.gross_revenue * t.comm_pct, 2) AS DECIMAL(38,2)) AS commercial_rebate_accrued,
       CAST(round(s.gross_revenue * t.cback_pct, 2) AS DECIMAL(38,2)) AS chargeback_accrued
FROM raw_sales s LEFT JOIN contract_terms t ON t.brand_id = s.brand_id
