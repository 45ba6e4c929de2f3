-- load ledger: reference result over the raw input tables.
SELECT brand_id, country_id, CAST(strptime(gl_month, '%Y-%m-%d') AS DATE) AS gl_month, gl_gross_revenue, gl_net_revenue FROM finance_gl
