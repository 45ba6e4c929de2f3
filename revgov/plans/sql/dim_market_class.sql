-- dim market class: reference result over the raw input tables.
SELECT molecule, therapeutic_class, sub_class, is_branded, country_id, month, total_units,
       TRUE AS included_in_total_class, is_branded AS included_in_branded_class, sub_class AS molecule_sub_class
FROM raw_market_units
