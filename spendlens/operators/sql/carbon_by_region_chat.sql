SELECT region_code, ROUND(SUM(COALESCE(total_lbm_emissions_value, 0)), 2) AS emissions
FROM carbon GROUP BY region_code
