WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing)
SELECT identity_line_item_id, usage_date, line_item_unblended_cost AS cost FROM b
WHERE usage_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
