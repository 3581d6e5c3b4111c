WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
uc AS (
  SELECT * FROM b
  WHERE usage_date BETWEEN DATE '{start}' AND DATE '{end}'
    AND line_item_line_item_type IS NOT NULL
    AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit'))
SELECT line_item_usage_account_id AS account_id, MAX(line_item_usage_account_name) AS account_name,
       CAST(ROUND(SUM(c), 2) AS DECIMAL(38,2)) AS total_cost
FROM uc GROUP BY 1 HAVING SUM(c) > 0
