WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
u AS (
  SELECT * FROM b
  WHERE usage_date BETWEEN DATE '{start}' AND DATE '{end}'
    AND line_item_line_item_type IS NOT NULL
    AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount')),
o AS (SELECT COALESCE(NULLIF(trim(resource_tags['user_owner']), ''), NULLIF(trim(resource_tags['user_name']), ''),
                      NULLIF(trim(resource_tags['user:Owner']), ''), NULLIF(trim(resource_tags['user:owner']), '')) AS owner,
             NULLIF(trim(line_item_resource_id), '') AS resource_id
      FROM u WHERE line_item_unblended_cost > 0)
SELECT DISTINCT owner, resource_id, CASE WHEN strpos(resource_id, 'ec2') > 0 OR strpos(resource_id, 'i-') > 0 THEN 'EC2' WHEN strpos(resource_id, 'rds') > 0 THEN 'RDS'
    WHEN strpos(resource_id, 's3') > 0 THEN 'S3' WHEN strpos(resource_id, 'lambda') > 0 THEN 'Lambda'
    WHEN strpos(resource_id, 'natgateway') > 0 THEN 'NAT Gateway' WHEN strpos(resource_id, 'route53') > 0 THEN 'Route 53' ELSE 'Other' END AS resource_type FROM o WHERE owner IS NOT NULL AND resource_id IS NOT NULL
