WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
u AS (
  SELECT * FROM b
  WHERE usage_date BETWEEN DATE '{start}' AND DATE '{end}'
    AND line_item_line_item_type IS NOT NULL
    AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount')),
daily AS (
  SELECT usage_date, CASE COALESCE(product['product_name'], line_item_product_code, 'Unknown') WHEN 'AmazonEC2' THEN 'EC2' WHEN 'AmazonVPC' THEN 'VPC' WHEN 'AmazonRDS' THEN 'RDS'
    WHEN 'AmazonS3' THEN 'S3' WHEN 'AWSGlue' THEN 'Glue' WHEN 'awskms' THEN 'KMS'
    WHEN 'AWSSecretsManager' THEN 'SecretsManager' WHEN 'AmazonRoute53' THEN 'Route53'
    WHEN 'AmazonCloudWatch' THEN 'CloudWatch' WHEN 'AmazonAthena' THEN 'Athena' WHEN 'AmazonECR' THEN 'ECR'
    ELSE COALESCE(product['product_name'], line_item_product_code, 'Unknown') END AS service, CAST(ROUND(SUM(c), 4) AS DECIMAL(38,4)) AS cost FROM u
  GROUP BY ALL),
days AS (SELECT DISTINCT usage_date FROM daily),
services AS (SELECT DISTINCT service FROM daily),
cells AS (SELECT days.usage_date, services.service, CAST(COALESCE(daily.cost, 0) AS DECIMAL(38,4)) AS cost
FROM days CROSS JOIN services LEFT JOIN daily ON daily.usage_date = days.usage_date AND daily.service = services.service),
keep AS (SELECT service FROM cells GROUP BY service HAVING SUM(cost) > 0 ORDER BY SUM(cost) DESC, service ASC LIMIT 8),
series AS (SELECT usage_date, service, cost FROM cells WHERE service IN (SELECT service FROM keep)),
r AS (SELECT * FROM u WHERE line_item_resource_id IS NOT NULL AND line_item_product_code IS NOT NULL
                       AND line_item_product_code <> ''),
rd AS (SELECT usage_date, CASE COALESCE(product['product_name'], line_item_product_code, 'Unknown') WHEN 'AmazonEC2' THEN 'EC2' WHEN 'AmazonVPC' THEN 'VPC' WHEN 'AmazonRDS' THEN 'RDS'
    WHEN 'AmazonS3' THEN 'S3' WHEN 'AWSGlue' THEN 'Glue' WHEN 'awskms' THEN 'KMS'
    WHEN 'AWSSecretsManager' THEN 'SecretsManager' WHEN 'AmazonRoute53' THEN 'Route53'
    WHEN 'AmazonCloudWatch' THEN 'CloudWatch' WHEN 'AmazonAthena' THEN 'Athena' WHEN 'AmazonECR' THEN 'ECR'
    ELSE COALESCE(product['product_name'], line_item_product_code, 'Unknown') END AS service, SUM(c) AS cost, COUNT(DISTINCT line_item_resource_id) AS n
       FROM r GROUP BY ALL),
tdays AS (SELECT DISTINCT usage_date FROM rd),
top AS (SELECT service, SUM(cost) AS total_cost, SUM(n) AS resource_days FROM rd GROUP BY service
        ORDER BY total_cost DESC, service ASC LIMIT 10),
grid AS (SELECT top.service, tdays.usage_date, COALESCE(rd.cost, 0) AS cost
         FROM top CROSS JOIN tdays LEFT JOIN rd ON rd.service = top.service AND rd.usage_date = tdays.usage_date),
arr AS (SELECT service, list(CAST(cost AS DECIMAL(38,10)) ORDER BY usage_date) AS daily_costs FROM grid GROUP BY service),
trends AS (
  SELECT top.service, CAST(top.total_cost AS DECIMAL(38,10)) AS total_cost, arr.daily_costs,
         CAST(top.resource_days AS BIGINT) AS resource_days
  FROM top JOIN arr USING (service)),
ok AS (SELECT * FROM trends WHERE total_cost > 0 AND resource_days > 0),
st AS (
  SELECT COUNT(*) AS services, CAST(SUM(total_cost) AS DOUBLE) AS total_cost, CAST(SUM(resource_days) AS BIGINT) AS resource_days,
         CAST(SUM(total_cost) AS DOUBLE) / NULLIF(SUM(resource_days), 0) AS cost_per_resource_day,
         arg_min(service, (-total_cost, service)) AS costliest_service,
         arg_min(service, (-resource_days, service)) AS busiest_service
  FROM ok),
rg AS (SELECT CAST(MIN(cost) AS DOUBLE) AS min_point, CAST(MAX(cost) AS DOUBLE) AS max_point FROM series)
SELECT services, total_cost, resource_days, cost_per_resource_day, costliest_service, busiest_service,
       min_point, max_point, (min_point + max_point) / 2 AS mid_point
FROM st, rg
