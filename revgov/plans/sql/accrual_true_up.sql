-- accrual true up: reference result over the raw input tables.
WITH claimed AS (SELECT sale_id, SUM(chargeback_actual) AS total FROM raw_chargebacks_actual GROUP BY sale_id)
SELECT a.accrual_id, a.sale_id, a.chargeback_accrued,
       CAST(COALESCE(c.total, 0) AS DECIMAL(38,2)) AS chargeback_actual_total,
       CAST(COALESCE(c.total, 0) - a.chargeback_accrued AS DECIMAL(38,2)) AS variance_vs_accrual
FROM raw_chargebacks_accrual a LEFT JOIN claimed c ON c.sale_id = a.sale_id
