WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
u AS (
  SELECT * FROM b
  WHERE usage_date BETWEEN DATE '{start}' AND DATE '{end}'
    AND line_item_line_item_type IS NOT NULL
    AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount')),
cells AS (SELECT usage_date, COALESCE(cost_category['a_w_s_organization'], 'Uncategorized') AS ou, CAST(ROUND(SUM(c), 2) AS DECIMAL(38,2)) AS cost FROM u GROUP BY 1, 2),
keep AS (SELECT ou FROM cells GROUP BY ou HAVING SUM(cost) > 0 ORDER BY SUM(cost) DESC, ou ASC LIMIT 8)
SELECT usage_date, ou, cost FROM cells WHERE ou IN (SELECT ou FROM keep) AND cost > 0.01
