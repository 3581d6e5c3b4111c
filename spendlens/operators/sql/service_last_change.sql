WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
u AS (
  SELECT * FROM b
  WHERE usage_date BETWEEN DATE '{start}' AND DATE '{end}'
    AND line_item_line_item_type IS NOT NULL
    AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount')),
r AS (SELECT * FROM u WHERE line_item_resource_id IS NOT NULL AND line_item_product_code IS NOT NULL
                       AND line_item_product_code <> ''),
rd AS (SELECT usage_date, CASE COALESCE(product['product_name'], line_item_product_code, 'Unknown') WHEN 'AmazonEC2' THEN 'EC2' WHEN 'AmazonVPC' THEN 'VPC' WHEN 'AmazonRDS' THEN 'RDS'
    WHEN 'AmazonS3' THEN 'S3' WHEN 'AWSGlue' THEN 'Glue' WHEN 'awskms' THEN 'KMS'
    WHEN 'AWSSecretsManager' THEN 'SecretsManager' WHEN 'AmazonRoute53' THEN 'Route53'
    WHEN 'AmazonCloudWatch' THEN 'CloudWatch' WHEN 'AmazonAthena' THEN 'Athena' WHEN 'AmazonECR' THEN 'ECR'
    ELSE COALESCE(product['product_name'], line_item_product_code, 'Unknown') END AS service, SUM(c) AS cost, COUNT(DISTINCT line_item_resource_id) AS n
       FROM r GROUP BY ALL),
days AS (SELECT DISTINCT usage_date FROM rd),
top AS (SELECT service, SUM(cost) AS total_cost, SUM(n) AS resource_days FROM rd GROUP BY service
        ORDER BY total_cost DESC, service ASC LIMIT 10),
grid AS (SELECT top.service, days.usage_date, COALESCE(rd.cost, 0) AS cost
         FROM top CROSS JOIN days LEFT JOIN rd ON rd.service = top.service AND rd.usage_date = days.usage_date),
arr AS (SELECT service, list(CAST(cost AS DECIMAL(38,10)) ORDER BY usage_date) AS daily_costs FROM grid GROUP BY service),
trends AS (
  SELECT top.service, CAST(top.total_cost AS DECIMAL(38,10)) AS total_cost, arr.daily_costs,
         CAST(top.resource_days AS BIGINT) AS resource_days
  FROM top JOIN arr USING (service))
SELECT service,
       CASE WHEN len(daily_costs) < 2 THEN 0.0
            WHEN daily_costs[-2] <> 0
              THEN 100.0 * (CAST(daily_costs[-1] AS DOUBLE) - CAST(daily_costs[-2] AS DOUBLE)) / CAST(daily_costs[-2] AS DOUBLE)
            WHEN daily_costs[-1] > 0 THEN 100.0 ELSE 0.0 END AS change_pct
FROM trends
