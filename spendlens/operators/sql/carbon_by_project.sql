WITH costed AS (
  SELECT COALESCE(NULLIF(trim(line_item_resource_id), ''), identity_line_item_id) AS k, NULLIF(trim(resource_tags['user:Project']), '') AS tag,
         line_item_usage_account_id AS account_id, line_item_product_code AS product_code, strftime(CAST(timezone('UTC', line_item_usage_start_date) AS DATE), '%Y-%m') AS usage_period,
         CAST(line_item_unblended_cost AS DECIMAL(28,10)) AS c
  FROM billing
  WHERE line_item_unblended_cost IS NOT NULL AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount')
    AND CAST(timezone('UTC', line_item_usage_start_date) AS DATE) BETWEEN DATE '{history_start}' AND DATE '{end}'),
main AS (SELECT k, tag AS main FROM costed WHERE tag IS NOT NULL GROUP BY k, tag
         QUALIFY ROW_NUMBER() OVER (PARTITION BY k ORDER BY SUM(c) DESC, COUNT(*) DESC, tag) = 1),
charges AS (SELECT *, COALESCE(tag, main, '<UNMAPPED>') AS project FROM costed LEFT JOIN main USING (k)),
paid AS (SELECT usage_period, account_id, product_code, project, SUM(c) AS cost FROM charges GROUP BY ALL HAVING SUM(c) > 0),
shares AS (SELECT *, CAST(cost AS DOUBLE) / CAST(SUM(cost) OVER (PARTITION BY usage_period, account_id, product_code) AS DOUBLE) AS share FROM paid),
emitted AS (
  SELECT usage_period, usage_account_id AS account_id, product_code, SUM(COALESCE(total_lbm_emissions_value, 0)) AS e
  FROM carbon GROUP BY ALL)
SELECT usage_period, COALESCE(project, '<UNMAPPED>') AS project, SUM(e * COALESCE(share, 1)) AS emissions
FROM emitted LEFT JOIN shares USING (usage_period, account_id, product_code) GROUP BY ALL
