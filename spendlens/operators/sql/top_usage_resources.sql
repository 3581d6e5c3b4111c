WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
uc AS (
  SELECT * FROM b
  WHERE usage_date BETWEEN DATE '{start}' AND DATE '{end}'
    AND line_item_line_item_type IS NOT NULL
    AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit'))
SELECT regexp_extract(line_item_resource_id, '[^/]*$') AS resource_id, line_item_usage_type AS usage_type,
       CAST(ROUND(SUM(c), 2) AS DECIMAL(38,2)) AS total_cost
FROM uc
WHERE line_item_product_code = 'AmazonEC2' AND line_item_resource_id IS NOT NULL AND line_item_resource_id <> ''
  AND strpos(line_item_usage_type, 'EBS') > 0
GROUP BY 1, 2 ORDER BY total_cost DESC, resource_id ASC, usage_type ASC LIMIT 15
