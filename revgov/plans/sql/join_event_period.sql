-- join event period: reference result over the raw input tables.
WITH cbm AS (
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
)
SELECT s.sale_id, s.brand_id, s.country_id, s.sale_month,
       CAST(COALESCE(cb.chargeback_cash_this_month, 0) AS DECIMAL(38,2)) AS chargeback_cash,
       CAST(COALESCE(rm.return_value_received_this_month, 0) AS DECIMAL(38,2)) AS returns_on_return_month
FROM raw_sales s
LEFT JOIN cbm cb ON cb.brand_id = s.brand_id AND cb.country_id = s.country_id AND cb.cash_month = s.sale_month
LEFT JOIN rrm rm ON rm.brand_id = s.brand_id AND rm.country_id = s.country_id AND rm.return_month = s.sale_month
