-- stg sellthrough: reference result over the raw input tables.
SELECT sellthrough_id, sale_id, brand_id, country_id, month, units_shipped_to_distributor,
       units_sold_to_pharmacy, units_in_distributor_inventory,
       CASE WHEN units_shipped_to_distributor = 0 THEN NULL
            ELSE CAST(units_sold_to_pharmacy AS DOUBLE) / CAST(units_shipped_to_distributor AS DOUBLE) END AS sellthrough_rate
FROM raw_distributor_sellthrough
