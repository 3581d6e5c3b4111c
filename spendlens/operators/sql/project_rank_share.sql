WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
u AS (
  SELECT * FROM b
  WHERE usage_date BETWEEN DATE '{start}' AND DATE '{end}'
    AND line_item_line_item_type IS NOT NULL
    AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount')),
r AS (
  SELECT identity_line_item_id, COALESCE(NULLIF(trim(line_item_resource_id), ''), identity_line_item_id) AS rk, CAST(line_item_unblended_cost AS DECIMAL(28,10)) AS cost,
         NULLIF(trim(resource_tags['user:Project']), '') AS p
  FROM u WHERE line_item_unblended_cost IS NOT NULL),
g AS (SELECT rk, p, SUM(cost) AS s, COUNT(*) AS n FROM r WHERE p IS NOT NULL GROUP BY rk, p),
d AS (SELECT rk, p AS dp, s, n FROM g QUALIFY ROW_NUMBER() OVER (PARTITION BY rk ORDER BY s DESC, n DESC, p ASC) = 1),
inf AS (
  SELECT identity_line_item_id, rk AS resource_key, cost, COALESCE(r.p, d.dp, '<UNMAPPED>') AS project,
         CASE WHEN r.p IS NOT NULL THEN 'tag' WHEN d.dp IS NOT NULL THEN 'inferred' ELSE 'unmapped' END AS source
  FROM r LEFT JOIN d USING (rk)),
prj AS (SELECT project, CASE WHEN project = '<UNMAPPED>' THEN 'Others' ELSE project END AS display_name,
       CAST(SUM(cost) AS DECIMAL(38,10)) AS total_cost, CAST(SUM(ROUND(cost * 100, 0)) AS BIGINT) AS total_cents,
       COUNT(DISTINCT resource_key) AS resource_count, COUNT(*) AS row_count
FROM inf GROUP BY project ORDER BY total_cents DESC, project ASC LIMIT 500)
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY total_cost DESC, project ASC) AS INTEGER) AS rank,
       CASE WHEN SUM(total_cost) OVER () > 0
            THEN CAST(ROUND(100 * CAST(total_cost AS DOUBLE) / CAST(SUM(total_cost) OVER () AS DOUBLE), 0) AS DOUBLE)
            ELSE 0 END AS share_pct
FROM prj
