-- Chargeback claims by receipt id: payable, or held back with the reasons.
WITH receipts AS (
    SELECT receipt_id, COUNT(*) AS copies,
           CASE WHEN COUNT(DISTINCT sale_id) = 1 THEN MIN(sale_id) END AS sale_id,
           CASE WHEN COUNT(DISTINCT chargeback_actual) = 1 THEN MIN(chargeback_actual) END AS claimed,
           concat_ws(',',
               CASE WHEN COUNT(DISTINCT sale_id) > 1 OR COUNT(DISTINCT chargeback_actual) > 1 THEN 'copies_disagree' END,
               CASE WHEN COUNT(chargeback_actual) = 0 THEN 'no_amount' END,
               CASE WHEN COUNT(*) FILTER (sale_id IN (SELECT sale_id FROM raw_sales)) = 0 THEN 'no_sale' END) AS problems,
           COALESCE(SUM(chargeback_actual), 0) AS total,
           COUNT(*) FILTER (sale_id IN (SELECT sale_id FROM raw_chargebacks_accrual WHERE chargeback_accrued IS NOT NULL)) > 0 AS accrued
    FROM raw_chargebacks_actual GROUP BY receipt_id
),
decided AS (SELECT *, CAST(CASE WHEN problems = '' THEN claimed ELSE 0 END AS DECIMAL(18,2)) AS payable FROM receipts)
SELECT receipt_id, copies, sale_id, claimed, problems, payable, CAST(total - payable AS DECIMAL(38,2)) AS held_back, accrued
FROM decided
