-- Net revenue per country and month after deductions that the feeds lack and returns still to come.
WITH valued AS (SELECT MAX(sale_month) AS v FROM raw_sales),
rets AS (SELECT * FROM raw_returns WHERE return_month <= (SELECT v FROM valued)),
-- The fact deducts all returns; those after the valuation month are added back, once per fact row of the sale.
later AS (SELECT sale_id, SUM(return_value) AS value FROM raw_returns WHERE return_month > (SELECT v FROM valued) GROUP BY sale_id),
known AS (
    SELECT country_id, sale_month,
           COALESCE(SUM(net_revenue + CASE WHEN l.value IS NULL THEN 0 ELSE l.value END), 0) AS known_net_revenue
    FROM {{fct_brand_revenue}} f LEFT JOIN later l ON l.sale_id = f.sale_id GROUP BY ALL
),
cells AS (
    SELECT s.country_id, s.sale_month, COALESCE(SUM(s.gross_revenue), 0) AS gross,
           datediff('month', s.sale_month, (SELECT v FROM valued)) AS open_for,
           SUM(CASE WHEN s.sale_id IN (SELECT sale_id FROM raw_rebates_govt WHERE govt_rebate_amount IS NOT NULL)
                    THEN 0 ELSE COALESCE(round(s.gross_revenue * t.govt_pct, 2), 0) END)
           + SUM(CASE WHEN s.sale_id IN (SELECT sale_id FROM raw_rebates_commercial WHERE commercial_rebate_amount IS NOT NULL)
                    THEN 0 ELSE COALESCE(round(s.gross_revenue * t.comm_pct, 2), 0) END)
           + SUM(CASE WHEN s.sale_id IN (SELECT sale_id FROM raw_chargebacks_accrual WHERE chargeback_accrued IS NOT NULL)
                    THEN 0 ELSE COALESCE(round(s.gross_revenue * t.cback_pct, 2), 0) END) AS missing
    FROM raw_sales s LEFT JOIN contract_terms t ON t.brand_id = s.brand_id GROUP BY s.country_id, s.sale_month
),
by_age AS (
    SELECT r.country_id, greatest(0, datediff('month', original_sale_month, return_month)) AS age, SUM(return_value) AS value
    FROM rets r JOIN cells c ON c.country_id = r.country_id AND c.sale_month = r.original_sale_month GROUP BY ALL
),
rates AS (
    SELECT a.country_id, a.age, CASE WHEN SUM(c.gross) = 0 THEN 0 ELSE CAST(any_value(a.value) AS DOUBLE) / CAST(SUM(c.gross) AS DOUBLE) END AS rate
    FROM by_age a JOIN cells c ON c.country_id = a.country_id AND c.open_for >= a.age GROUP BY a.country_id, a.age
),
to_come AS (
    SELECT c.country_id, c.sale_month, CAST(c.gross AS DOUBLE) * COALESCE(SUM(r.rate), 0) AS expected_returns
    FROM cells c LEFT JOIN rates r ON r.country_id = c.country_id AND r.age > c.open_for GROUP BY c.country_id, c.sale_month, c.gross
)
SELECT country_id, sale_month, CAST(known_net_revenue AS DECIMAL(38,2)) AS known_net_revenue, CAST(missing AS DECIMAL(38,2)) AS missing_deductions,
       expected_returns, CAST(known_net_revenue - missing AS DOUBLE) - expected_returns AS final_net_revenue
FROM cells JOIN known USING (country_id, sale_month) JOIN to_come USING (country_id, sale_month)
