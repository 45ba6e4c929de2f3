-- chargebacks by receipt month: reference result over the raw input tables.
WITH cbm AS (
    SELECT brand_id, country_id, receipt_month AS cash_month,
           SUM(chargeback_actual) AS chargeback_cash_this_month
    FROM raw_chargebacks_actual
    GROUP BY brand_id, country_id, receipt_month
)
SELECT * FROM cbm
