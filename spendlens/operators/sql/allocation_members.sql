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
  FROM r LEFT JOIN d USING (rk))
SELECT DISTINCT project, resource_key, CASE WHEN strpos(lower(resource_key), 'ec2') > 0 OR starts_with(lower(resource_key), 'i-') THEN 'EC2'
    WHEN strpos(lower(resource_key), 'rds') > 0 OR starts_with(lower(resource_key), 'db-') THEN 'RDS'
    WHEN strpos(lower(resource_key), 's3') > 0 OR strpos(lower(resource_key), 'bucket') > 0 THEN 'S3'
    WHEN strpos(lower(resource_key), 'lambda') > 0 OR strpos(lower(resource_key), 'function') > 0 THEN 'Lambda'
    WHEN strpos(lower(resource_key), 'nat') > 0 THEN 'NAT Gateway'
    WHEN strpos(lower(resource_key), 'route53') > 0 OR strpos(lower(resource_key), 'hostedzone') > 0 THEN 'Route 53' ELSE 'Other' END AS resource_type FROM inf
