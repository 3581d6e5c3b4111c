WITH charges AS (
  SELECT line_item_usage_account_id AS account_id, line_item_product_code AS product_code,
         lower(CASE WHEN strpos(trim(line_item_resource_id), '/') > 0 THEN COALESCE(NULLIF(regexp_extract(trim(line_item_resource_id), '[^/]*$'), ''), trim(line_item_resource_id))
               WHEN strpos(trim(line_item_resource_id), ':') > 0 THEN COALESCE(NULLIF(regexp_extract(trim(line_item_resource_id), '[^:]*$'), ''), trim(line_item_resource_id)) ELSE NULLIF(trim(line_item_resource_id), '') END) AS r,
         CAST(timezone('UTC', line_item_usage_start_date) AS DATE) >= DATE '2025-12-01' AS later, COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing WHERE line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount') AND CAST(timezone('UTC', line_item_usage_start_date) AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2025-12-31'),
resources AS (
  SELECT account_id, product_code, r, COALESCE(SUM(c) FILTER (NOT later), 0) AS was, COALESCE(SUM(c) FILTER (later), 0) AS now,
         COUNT(*) FILTER (NOT later) AS rows_was, COUNT(*) FILTER (later) AS rows_now
  FROM charges GROUP BY ALL)
SELECT account_id, product_code, SUM(was) AS cost_before, SUM(now) AS cost_after,
       COALESCE(SUM(now) FILTER (r IS NOT NULL AND rows_was = 0), 0) AS new_cost,
       COALESCE(SUM(-was) FILTER (r IS NOT NULL AND rows_now = 0), 0) AS gone_cost,
       COALESCE(SUM(now - was) FILTER (r IS NOT NULL AND rows_was > 0 AND rows_now > 0 AND now > was), 0) AS increase,
       COALESCE(SUM(now - was) FILTER (r IS NOT NULL AND rows_was > 0 AND rows_now > 0 AND now < was), 0) AS decrease,
       COALESCE(SUM(now - was) FILTER (r IS NULL), 0) AS unassigned_change
FROM resources GROUP BY account_id, product_code
