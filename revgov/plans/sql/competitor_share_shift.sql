-- Shares of sub-class market units per molecule, country and quarter, against a year earlier.
WITH units AS (
    SELECT therapeutic_class, sub_class, country_id, CAST(date_trunc('quarter', month) AS DATE) AS quarter_start,
           molecule, is_branded, CAST(COALESCE(SUM(total_units), 0) AS BIGINT) AS units
    FROM raw_market_units GROUP BY ALL
),
market AS (
    SELECT therapeutic_class, sub_class, country_id, quarter_start, CAST(SUM(units) AS HUGEINT) AS m FROM units GROUP BY ALL
),
listed AS (
    SELECT therapeutic_class, sub_class, country_id, quarter_start, molecule, is_branded FROM units
    UNION
    SELECT therapeutic_class, sub_class, country_id, CAST(quarter_start + INTERVAL 1 YEAR AS DATE), molecule, is_branded FROM units
),
shares AS (
    SELECT l.*, COALESCE(u.units, 0) AS units, COALESCE(p.units, 0) AS prior_units,
           CASE WHEN m.m > 0 THEN CAST((20000 * COALESCE(u.units, 0) + m.m) // (2 * m.m) AS DECIMAL(18,0)) * 0.01 END AS share,
           CASE WHEN b.m > 0 THEN CAST((20000 * COALESCE(p.units, 0) + b.m) // (2 * b.m) AS DECIMAL(18,0)) * 0.01 END AS prior_share
    FROM listed l
    JOIN market m USING (therapeutic_class, sub_class, country_id, quarter_start)
    LEFT JOIN units u USING (therapeutic_class, sub_class, country_id, quarter_start, molecule, is_branded)
    LEFT JOIN units p ON (p.therapeutic_class, p.sub_class, p.country_id, p.molecule, p.is_branded)
            = (l.therapeutic_class, l.sub_class, l.country_id, l.molecule, l.is_branded)
        AND p.quarter_start + INTERVAL 1 YEAR = l.quarter_start
    LEFT JOIN market b ON (b.therapeutic_class, b.sub_class, b.country_id) = (l.therapeutic_class, l.sub_class, l.country_id)
        AND b.quarter_start + INTERVAL 1 YEAR = l.quarter_start
)
SELECT therapeutic_class, sub_class, country_id, quarter_start, molecule, is_branded, units, prior_units,
       CAST(share AS DOUBLE) AS share_pct, CAST(prior_share AS DOUBLE) AS prior_share_pct,
       CAST(share - prior_share AS DOUBLE) AS share_change_pp
FROM shares
