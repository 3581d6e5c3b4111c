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
series AS (SELECT usage_date, service, cost FROM cells WHERE service IN (SELECT service FROM keep))
SELECT * FROM series
