WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
u AS (
  SELECT * FROM b
  WHERE usage_date BETWEEN DATE '{start}' AND DATE '{end}'
    AND line_item_line_item_type IS NOT NULL
    AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount')),
agg AS (
  SELECT COALESCE(SUM(c), 0) AS t,
         COUNT(DISTINCT CASE WHEN line_item_unblended_cost > 0 THEN line_item_usage_account_id END) AS aa,
         COALESCE(SUM(CASE WHEN strpos(lower(line_item_product_code), 'support') > 0 THEN c END), 0) AS sup,
         COALESCE(SUM(CASE WHEN bill_billing_entity = 'AWS Marketplace' THEN c END), 0) AS mp
  FROM u),
svc AS (SELECT COALESCE(product['product_name'], line_item_product_code, 'Unknown') AS k, SUM(c) AS s FROM u GROUP BY 1 ORDER BY s DESC, k ASC LIMIT 1),
reg AS (SELECT COALESCE(NULLIF(trim(product_region_code), ''), 'Global') AS k, SUM(c) AS s FROM u GROUP BY 1
        ORDER BY s DESC, k ASC LIMIT 1),
acc AS (SELECT line_item_usage_account_id AS k, SUM(c) AS s FROM u GROUP BY 1 ORDER BY s DESC, k ASC LIMIT 1)
SELECT CAST(ROUND(t, 2) AS DECIMAL(38,2)) AS total_cost, aa AS active_accounts, CAST(ROUND(sup, 2) AS DECIMAL(38,2)) AS support_cost, CAST(ROUND(mp, 2) AS DECIMAL(38,2)) AS marketplace_cost,
       COALESCE(svc.k, 'N/A') AS top_service, CAST(ROUND(COALESCE(svc.s, 0), 2) AS DECIMAL(38,2)) AS top_service_cost,
       COALESCE(reg.k, 'N/A') AS top_region, CAST(ROUND(COALESCE(reg.s, 0), 2) AS DECIMAL(38,2)) AS top_region_cost,
       COALESCE(acc.k, 'N/A') AS top_account, CAST(ROUND(COALESCE(acc.s, 0), 2) AS DECIMAL(38,2)) AS top_account_cost,
       CASE WHEN t > 0 THEN ROUND(100 * CAST(sup AS DOUBLE) / CAST(t AS DOUBLE), 2) ELSE 0 END AS support_pct,
       CASE WHEN t > 0 THEN ROUND(100 * CAST(mp AS DOUBLE) / CAST(t AS DOUBLE), 2) ELSE 0 END AS marketplace_pct,
       CASE WHEN t > 0 THEN ROUND(100 * CAST(COALESCE(svc.s, 0) AS DOUBLE) / CAST(t AS DOUBLE), 2) ELSE 0 END AS top_service_pct,
       CASE WHEN t > 0 THEN ROUND(100 * CAST(COALESCE(reg.s, 0) AS DOUBLE) / CAST(t AS DOUBLE), 2) ELSE 0 END AS top_region_pct,
       CASE WHEN t > 0 THEN ROUND(100 * CAST(COALESCE(acc.s, 0) AS DOUBLE) / CAST(t AS DOUBLE), 2) ELSE 0 END AS top_account_pct
FROM agg LEFT JOIN svc ON TRUE LEFT JOIN reg ON TRUE LEFT JOIN acc ON TRUE
