WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
uh AS (
  SELECT * FROM b
  WHERE usage_date BETWEEN DATE '{history_start}' AND DATE '{end}'
    AND line_item_line_item_type IS NOT NULL
    AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount')),
daily AS (
  SELECT usage_date, CASE COALESCE(product['product_name'], line_item_product_code, 'Unknown') WHEN 'AmazonEC2' THEN 'EC2' WHEN 'AmazonVPC' THEN 'VPC' WHEN 'AmazonRDS' THEN 'RDS'
    WHEN 'AmazonS3' THEN 'S3' WHEN 'AWSGlue' THEN 'Glue' WHEN 'awskms' THEN 'KMS'
    WHEN 'AWSSecretsManager' THEN 'SecretsManager' WHEN 'AmazonRoute53' THEN 'Route53'
    WHEN 'AmazonCloudWatch' THEN 'CloudWatch' WHEN 'AmazonAthena' THEN 'Athena' WHEN 'AmazonECR' THEN 'ECR'
    ELSE COALESCE(product['product_name'], line_item_product_code, 'Unknown') END AS service, CAST(ROUND(SUM(c), 4) AS DECIMAL(38,4)) AS cost FROM uh
  GROUP BY ALL)
SELECT * FROM daily
