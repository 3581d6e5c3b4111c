WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
u AS (
  SELECT * FROM b
  WHERE usage_date BETWEEN DATE '{start}' AND DATE '{end}'
    AND line_item_line_item_type IS NOT NULL
    AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount')),
o AS (
  SELECT COALESCE(NULLIF(trim(resource_tags['user_owner']), ''), NULLIF(trim(resource_tags['user_name']), ''),
    NULLIF(trim(resource_tags['user:Owner']), ''), NULLIF(trim(resource_tags['user:owner']), '')) AS owner, line_item_resource_id AS rid, CAST(line_item_unblended_cost AS DECIMAL(28,10)) AS cost
  FROM u WHERE line_item_unblended_cost > 0),
own AS (
  SELECT owner, CAST(ROUND(SUM(cost), 2) AS DECIMAL(38,2)) AS total_cost, CAST(SUM(ROUND(cost * 100, 0)) AS BIGINT) AS total_cents,
         COUNT(DISTINCT rid) AS resource_count, list_sort(list_distinct(list(NULLIF(trim(rid), '')))) AS resources
  FROM o WHERE owner IS NOT NULL GROUP BY owner ORDER BY total_cost DESC, owner LIMIT 500)
SELECT COUNT(*) AS groups, CAST(COALESCE(SUM(total_cost), 0) AS DECIMAL(38,2)) AS total_cost,
       CAST(COALESCE(SUM(resource_count), 0) AS BIGINT) AS total_resources,
       CASE WHEN COUNT(*) > 0 THEN CAST(SUM(total_cost) AS DOUBLE) / COUNT(*) ELSE 0 END AS avg_cost
FROM own
