WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
uc AS (
  SELECT * FROM b
  WHERE usage_date BETWEEN DATE '{start}' AND DATE '{end}'
    AND line_item_line_item_type IS NOT NULL
    AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit')),
g AS (SELECT line_item_product_code AS code, MAX(product['product_name']) AS name, SUM(c) AS s FROM uc GROUP BY 1)
SELECT COALESCE(name, code) AS service, CAST(ROUND(s, 2) AS DECIMAL(38,2)) AS total_cost, FALSE AS is_total FROM g WHERE s > 0.01
UNION ALL
SELECT 'TOTAL', CAST(ROUND(COALESCE(SUM(c), 0), 2) AS DECIMAL(38,2)), TRUE FROM uc
