WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
u AS (
  SELECT * FROM b
  WHERE usage_date BETWEEN DATE '{start}' AND DATE '{end}'
    AND line_item_line_item_type IS NOT NULL
    AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount')),
byp AS (
  SELECT COALESCE(cost_category['product_category'], 'Uncategorized') AS category, line_item_product_code AS product_code,
         COALESCE(MAX(product['product_name']), line_item_product_code, 'Unknown') AS service_name, SUM(c) AS s
  FROM u GROUP BY 1, 2),
det AS (SELECT category, product_code, service_name, CAST(ROUND(s, 2) AS DECIMAL(38,2)) AS cost FROM byp WHERE s > 0)
SELECT * FROM det
