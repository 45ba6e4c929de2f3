-- scan raw table: reference result over the raw input tables.
SELECT * FROM raw_chargebacks_actual
