-- Each sale once, with the values its repeated rows agree on, beside what the fact reports for it.
WITH sold AS (
    SELECT sale_id, COUNT(DISTINCT brand_id) AS n1, MIN(brand_id) AS brand_id, COUNT(DISTINCT country_id) AS n2,
           MIN(country_id) AS country_id, COUNT(DISTINCT sale_month) AS n3, MIN(sale_month) AS sale_month,
           COUNT(DISTINCT gross_revenue) AS n4, MIN(gross_revenue) AS gross_revenue
    FROM raw_sales GROUP BY sale_id
),
govt AS (SELECT sale_id, COUNT(DISTINCT govt_rebate_amount) AS n5, MIN(govt_rebate_amount) AS govt FROM raw_rebates_govt GROUP BY sale_id),
comm AS (SELECT sale_id, COUNT(DISTINCT commercial_rebate_amount) AS n6, MIN(commercial_rebate_amount) AS comm FROM raw_rebates_commercial GROUP BY sale_id),
accrual AS (SELECT sale_id, COUNT(DISTINCT chargeback_accrued) AS n7, MIN(chargeback_accrued) AS cback FROM raw_chargebacks_accrual GROUP BY sale_id),
returned AS (
    SELECT sale_id, MAX(n) AS n8, SUM(v) AS ret FROM (
        SELECT sale_id, return_id, COUNT(DISTINCT return_value) AS n, MIN(return_value) AS v FROM raw_returns GROUP BY sale_id, return_id
    ) GROUP BY sale_id
),
published AS (SELECT sale_id, CAST(SUM(net_revenue) AS DECIMAL(38,2)) AS published_net_revenue FROM {{fct_brand_revenue}} GROUP BY sale_id),
settled AS (
    SELECT s.sale_id, CASE WHEN n1 = 1 THEN brand_id END AS brand_id, CASE WHEN n2 = 1 THEN country_id END AS country_id,
           CASE WHEN n3 = 1 THEN sale_month END AS sale_month, CASE WHEN n4 = 1 THEN gross_revenue END AS gross_revenue,
           CAST(CASE WHEN n5 > 1 THEN NULL ELSE COALESCE(govt, 0) END AS DECIMAL(18,2)) AS govt_rebate_amount,
           CAST(CASE WHEN n6 > 1 THEN NULL ELSE COALESCE(comm, 0) END AS DECIMAL(18,2)) AS commercial_rebate_amount,
           CAST(CASE WHEN n7 > 1 THEN NULL ELSE COALESCE(cback, 0) END AS DECIMAL(18,2)) AS chargeback_accrued,
           CAST(CASE WHEN n8 > 1 THEN NULL ELSE COALESCE(ret, 0) END AS DECIMAL(38,2)) AS returns_on_booking_month,
           concat_ws(',', CASE WHEN n1 > 1 THEN 'brand_id' END, CASE WHEN n2 > 1 THEN 'country_id' END,
               CASE WHEN n3 > 1 THEN 'sale_month' END, CASE WHEN n4 > 1 THEN 'gross_revenue' END,
               CASE WHEN n5 > 1 THEN 'govt_rebate_amount' END, CASE WHEN n6 > 1 THEN 'commercial_rebate_amount' END,
               CASE WHEN n7 > 1 THEN 'chargeback_accrued' END, CASE WHEN n8 > 1 THEN 'returns_on_booking_month' END) AS conflicts,
           published_net_revenue
    FROM sold s LEFT JOIN govt USING (sale_id) LEFT JOIN comm USING (sale_id) LEFT JOIN accrual USING (sale_id)
    LEFT JOIN returned USING (sale_id) LEFT JOIN published USING (sale_id)
),
net AS (
    SELECT *, CAST(gross_revenue - govt_rebate_amount - commercial_rebate_amount - chargeback_accrued - returns_on_booking_month
        AS DECIMAL(38,2)) AS net_revenue
    FROM settled
)
SELECT sale_id, brand_id, country_id, sale_month, gross_revenue, govt_rebate_amount, commercial_rebate_amount, chargeback_accrued,
       returns_on_booking_month, net_revenue, conflicts, published_net_revenue,
       CAST(published_net_revenue - net_revenue AS DECIMAL(38,2)) AS removed
FROM net
