-- Ledger rows within 2% of each team's definition of net revenue, per brand.
WITH figures AS (
    SELECT brand_id, country_id, sale_month, 'no_deductions' AS definition, s1_team_a_no_rebates AS figure FROM {{divergence_rebate_netting}}
    UNION ALL SELECT brand_id, country_id, sale_month, 'govt_only', s1_team_b_govt_only FROM {{divergence_rebate_netting}}
    UNION ALL SELECT brand_id, country_id, sale_month, 'govt_and_commercial', s1_team_c_govt_and_commercial FROM {{divergence_rebate_netting}}
    UNION ALL SELECT brand_id, country_id, sale_month, 'accrual_basis', s1_team_d_all_deductions FROM {{divergence_rebate_netting}}
    UNION ALL SELECT brand_id, country_id, sale_month, 'cash_basis', s2_cash_basis FROM {{divergence_chargeback_timing}}
    UNION ALL SELECT brand_id, country_id, sale_month, 'returns_on_booking_month', s4_returns_on_booking_month FROM {{divergence_returns_allocation}}
    UNION ALL SELECT brand_id, country_id, sale_month, 'returns_on_return_month', s4_returns_on_return_month FROM {{divergence_returns_allocation}}
),
cells AS (SELECT brand_id, country_id, sale_month, definition, SUM(figure) AS figure FROM figures GROUP BY ALL),
results AS (
    SELECT c.brand_id, definition, COUNT(*) AS compared,
           COUNT(*) FILTER (abs(figure - gl_net_revenue) <= 0.02 * gl_net_revenue) AS matched
    FROM finance_gl g JOIN cells c ON c.brand_id = g.brand_id AND c.country_id = g.country_id AND c.sale_month = CAST(g.gl_month AS DATE)
    WHERE gl_net_revenue > 0 AND figure IS NOT NULL GROUP BY ALL
)
SELECT *, matched > 0 AND matched = MAX(matched) OVER (PARTITION BY brand_id) AS best FROM results
