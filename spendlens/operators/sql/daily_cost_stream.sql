WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing)
SELECT usage_date, line_item_usage_account_id AS account_id, line_item_product_code AS product_code,
       CAST(SUM(c) AS DECIMAL(38,10)) AS cost, COUNT(*) AS rows
FROM b
WHERE line_item_line_item_type IS NOT NULL
  AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount')
GROUP BY 1, 2, 3
