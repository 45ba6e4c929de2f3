-- Accrued chargebacks against claims received and expected, as of the latest accrued month.
WITH v AS (SELECT MAX(sale_month) AS month FROM raw_chargebacks_accrual),
cells AS (
    SELECT country_id, sale_month, CAST(COALESCE(SUM(chargeback_accrued), 0) AS DECIMAL(38,2)) AS accrued
    FROM raw_chargebacks_accrual GROUP BY ALL
),
claims AS (
    SELECT c.country_id, c.sale_month, greatest(0, date_diff('month', r.original_sale_month, r.receipt_month)) AS age,
           COALESCE(r.chargeback_actual, 0) AS claimed
    FROM raw_chargebacks_actual r JOIN cells c ON c.country_id = r.country_id AND c.sale_month = r.original_sale_month
    WHERE r.receipt_month <= (SELECT month FROM v)
),
rates AS (
    SELECT country_id, age, COALESCE(CAST(SUM(claimed) AS DOUBLE) / NULLIF(CAST((
               SELECT SUM(accrued) FROM cells c WHERE c.country_id = claims.country_id
               AND date_diff('month', c.sale_month, (SELECT month FROM v)) >= claims.age) AS DOUBLE), 0), 0) AS rate
    FROM claims GROUP BY country_id, age
),
figures AS (
    SELECT c.country_id, c.sale_month, c.accrued,
           CAST(COALESCE((SELECT SUM(claimed) FROM claims x
                          WHERE x.country_id = c.country_id AND x.sale_month = c.sale_month), 0) AS DECIMAL(38,2)) AS received,
           CAST(c.accrued AS DOUBLE) * COALESCE((SELECT SUM(rate) FROM rates r WHERE r.country_id = c.country_id
               AND r.age > date_diff('month', c.sale_month, (SELECT month FROM v))), 0) AS expected
    FROM cells c
)
SELECT *, CAST(accrued - received AS DOUBLE) - expected AS reserve_gap FROM figures
