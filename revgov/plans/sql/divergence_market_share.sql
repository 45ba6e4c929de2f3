-- divergence market share: reference result over the raw input tables.
WITH sub AS (
    SELECT therapeutic_class, sub_class AS molecule_sub_class, country_id, month,
           CAST(SUM(total_units) AS BIGINT) AS sub_class_total_units,
           CAST(SUM(CASE WHEN is_branded THEN total_units ELSE 0 END) AS BIGINT) AS branded_only_total_units
    FROM raw_market_units
    GROUP BY therapeutic_class, sub_class, country_id, month
),
cls AS (
    SELECT therapeutic_class, country_id, month,
           CAST(SUM(total_units) AS BIGINT) AS total_class_units,
           CAST(SUM(CASE WHEN is_branded THEN total_units ELSE 0 END) AS BIGINT) AS branded_only_units
    FROM raw_market_units
    GROUP BY therapeutic_class, country_id, month
),
jmd AS (
    SELECT s.sale_id, s.brand_id, s.country_id, s.sale_month, s.paid_units_shipped, b.therapeutic_class, b.sub_class,
           CAST(COALESCE(m.sub_class_total_units, 0) AS BIGINT) AS sub_class_units,
           CAST(COALESCE(m.branded_only_total_units, 0) AS BIGINT) AS branded_sub_class_units,
           CAST(COALESCE(c.total_class_units, 0) AS BIGINT) AS total_class_units,
           CAST(COALESCE(c.branded_only_units, 0) AS BIGINT) AS branded_class_units
    FROM raw_sales s
    LEFT JOIN brand_lookup b ON b.brand_id = s.brand_id
    LEFT JOIN sub m ON m.therapeutic_class = b.therapeutic_class AND m.molecule_sub_class = b.sub_class
                   AND m.country_id = s.country_id AND m.month = s.sale_month
    LEFT JOIN cls c ON c.therapeutic_class = b.therapeutic_class AND c.country_id = s.country_id
                   AND c.month = s.sale_month
)
SELECT v.sale_id, v.brand_id, v.country_id, v.sale_month,
       CAST((CASE WHEN (v.sub_class_units) IS NULL OR (v.sub_class_units) = 0 OR (v.paid_units_shipped) IS NULL THEN NULL ELSE CAST(sign(CAST((v.paid_units_shipped) AS HUGEINT)) * sign(CAST((v.sub_class_units) AS HUGEINT)) * ((2 * abs(CAST((v.paid_units_shipped) AS HUGEINT)) * 10000 + abs(CAST((v.sub_class_units) AS HUGEINT))) // (2 * abs(CAST((v.sub_class_units) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END) AS DOUBLE) AS s5_market_share_sub_class,
       CAST((CASE WHEN (v.branded_class_units) IS NULL OR (v.branded_class_units) = 0 OR (v.paid_units_shipped) IS NULL THEN NULL ELSE CAST(sign(CAST((v.paid_units_shipped) AS HUGEINT)) * sign(CAST((v.branded_class_units) AS HUGEINT)) * ((2 * abs(CAST((v.paid_units_shipped) AS HUGEINT)) * 10000 + abs(CAST((v.branded_class_units) AS HUGEINT))) // (2 * abs(CAST((v.branded_class_units) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END) AS DOUBLE) AS s5_market_share_branded_only,
       CAST((CASE WHEN (v.total_class_units) IS NULL OR (v.total_class_units) = 0 OR (v.paid_units_shipped) IS NULL THEN NULL ELSE CAST(sign(CAST((v.paid_units_shipped) AS HUGEINT)) * sign(CAST((v.total_class_units) AS HUGEINT)) * ((2 * abs(CAST((v.paid_units_shipped) AS HUGEINT)) * 10000 + abs(CAST((v.total_class_units) AS HUGEINT))) // (2 * abs(CAST((v.total_class_units) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END) AS DOUBLE) AS s5_market_share_total_class,
       CAST(round(COALESCE(greatest((CASE WHEN (v.sub_class_units) IS NULL OR (v.sub_class_units) = 0 OR (v.paid_units_shipped) IS NULL THEN NULL ELSE CAST(sign(CAST((v.paid_units_shipped) AS HUGEINT)) * sign(CAST((v.sub_class_units) AS HUGEINT)) * ((2 * abs(CAST((v.paid_units_shipped) AS HUGEINT)) * 10000 + abs(CAST((v.sub_class_units) AS HUGEINT))) // (2 * abs(CAST((v.sub_class_units) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END), (CASE WHEN (v.branded_class_units) IS NULL OR (v.branded_class_units) = 0 OR (v.paid_units_shipped) IS NULL THEN NULL ELSE CAST(sign(CAST((v.paid_units_shipped) AS HUGEINT)) * sign(CAST((v.branded_class_units) AS HUGEINT)) * ((2 * abs(CAST((v.paid_units_shipped) AS HUGEINT)) * 10000 + abs(CAST((v.branded_class_units) AS HUGEINT))) // (2 * abs(CAST((v.branded_class_units) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END), (CASE WHEN (v.total_class_units) IS NULL OR (v.total_class_units) = 0 OR (v.paid_units_shipped) IS NULL THEN NULL ELSE CAST(sign(CAST((v.paid_units_shipped) AS HUGEINT)) * sign(CAST((v.total_class_units) AS HUGEINT)) * ((2 * abs(CAST((v.paid_units_shipped) AS HUGEINT)) * 10000 + abs(CAST((v.total_class_units) AS HUGEINT))) // (2 * abs(CAST((v.total_class_units) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END)), 0) - COALESCE(least((CASE WHEN (v.sub_class_units) IS NULL OR (v.sub_class_units) = 0 OR (v.paid_units_shipped) IS NULL THEN NULL ELSE CAST(sign(CAST((v.paid_units_shipped) AS HUGEINT)) * sign(CAST((v.sub_class_units) AS HUGEINT)) * ((2 * abs(CAST((v.paid_units_shipped) AS HUGEINT)) * 10000 + abs(CAST((v.sub_class_units) AS HUGEINT))) // (2 * abs(CAST((v.sub_class_units) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END), (CASE WHEN (v.branded_class_units) IS NULL OR (v.branded_class_units) = 0 OR (v.paid_units_shipped) IS NULL THEN NULL ELSE CAST(sign(CAST((v.paid_units_shipped) AS HUGEINT)) * sign(CAST((v.branded_class_units) AS HUGEINT)) * ((2 * abs(CAST((v.paid_units_shipped) AS HUGEINT)) * 10000 + abs(CAST((v.branded_class_units) AS HUGEINT))) // (2 * abs(CAST((v.branded_class_units) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END), (CASE WHEN (v.total_class_units) IS NULL OR (v.total_class_units) = 0 OR (v.paid_units_shipped) IS NULL THEN NULL ELSE CAST(sign(CAST((v.paid_units_shipped) AS HUGEINT)) * sign(CAST((v.total_class_units) AS HUGEINT)) * ((2 * abs(CAST((v.paid_units_shipped) AS HUGEINT)) * 10000 + abs(CAST((v.total_class_units) AS HUGEINT))) // (2 * abs(CAST((v.total_class_units) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END)), 0), 1) AS DOUBLE) AS s5_market_share_spread_pp
FROM jmd v
