-- Month-end stock after all movements have arrived.
SELECT * FROM {{inventory_rollforward}}
