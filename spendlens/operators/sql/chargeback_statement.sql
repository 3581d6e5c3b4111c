WITH costed AS (
  SELECT COALESCE(NULLIF(trim(line_item_resource_id), ''), identity_line_item_id) AS k, NULLIF(trim(resource_tags['user:Project']), '') AS tag,
         line_item_usage_account_id AS account_id, line_item_product_code AS product_code, strftime(CAST(timezone('UTC', line_item_usage_start_date) AS DATE), '%Y-%m') AS usage_period,
         CAST(line_item_unblended_cost AS DECIMAL(28,10)) AS c
  FROM billing
  WHERE line_item_unblended_cost IS NOT NULL AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount')
    AND CAST(timezone('UTC', line_item_usage_start_date) AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'),
main AS (SELECT k, tag AS main FROM costed WHERE tag IS NOT NULL GROUP BY k, tag
         QUALIFY ROW_NUMBER() OVER (PARTITION BY k ORDER BY SUM(c) DESC, COUNT(*) DESC, tag) = 1),
charges AS (SELECT *, COALESCE(tag, main, '<UNMAPPED>') AS project FROM costed LEFT JOIN main USING (k)),
spend AS (SELECT account_id, project, SUM(c) AS cost FROM charges GROUP BY ALL),
accounts AS (
  SELECT account_id, COALESCE(SUM(cost) FILTER (project = '<UNMAPPED>'), 0) AS pool, SUM(cost) FILTER (project <> '<UNMAPPED>' AND cost > 0) AS base
  FROM spend GROUP BY account_id)
SELECT account_id, project, CAST(cost AS DECIMAL(38,10)) AS direct_cost,
       CASE WHEN cost > 0 THEN CAST(pool AS DOUBLE) * CAST(cost AS DOUBLE) / CAST(base AS DOUBLE) ELSE 0 END AS shared_cost,
       CAST(cost AS DOUBLE) + shared_cost AS total_cost
FROM spend JOIN accounts USING (account_id) WHERE project <> '<UNMAPPED>'
UNION ALL
SELECT account_id, project, 0, CAST(pool AS DOUBLE), CAST(pool AS DOUBLE)
FROM spend JOIN accounts USING (account_id) WHERE project = '<UNMAPPED>' AND base IS NULL
