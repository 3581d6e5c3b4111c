WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
r AS (
  SELECT line_item_resource_id AS rid, line_item_product_code AS svc, usage_date, c FROM b
  WHERE line_item_line_item_type IS NOT NULL
    AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit')
    AND line_item_resource_id IS NOT NULL AND line_item_resource_id <> ''
    AND usage_date BETWEEN DATE '{as_of}' - 14 AND DATE '{as_of}'),
g AS (
  SELECT rid, svc,
         CAST(COALESCE(SUM(CASE WHEN usage_date >= DATE '{as_of}' - 7 THEN c END), 0) AS DECIMAL(38,10)) AS rs,
         CAST(COALESCE(SUM(CASE WHEN usage_date < DATE '{as_of}' - 7 THEN c END), 0) AS DECIMAL(38,10)) AS ps
  FROM r GROUP BY rid, svc)
SELECT regexp_extract(rid, '[^/]*$') AS resource_id, svc AS service,
       CAST(ROUND(rs / 7, 2) AS DOUBLE) AS recent_avg, CAST(ROUND(ps / 7, 2) AS DOUBLE) AS prior_avg,
       CAST(ROUND((rs - ps) / 7, 2) AS DOUBLE) AS daily_increase,
       CASE WHEN ps <> 0 THEN CAST(ROUND((rs - ps) * 100 / ps, 1) AS DOUBLE) END AS pct
FROM g WHERE rs > ps * 1.3 AND rs > 7.0
ORDER BY daily_increase DESC, resource_id ASC, service ASC LIMIT 15
