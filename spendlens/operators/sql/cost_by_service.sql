WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
u AS (
  SELECT * FROM b
  WHERE usage_date BETWEEN DATE '{start}' AND DATE '{end}'
    AND line_item_line_item_type IS NOT NULL
    AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount')),
g AS (
  SELECT COALESCE(product['product_name'], line_item_product_code, 'Unknown') AS service_raw, line_item_product_code AS code, product_location AS loc, SUM(c) AS s
  FROM u GROUP BY ALL),
t AS (SELECT * FROM g ORDER BY s DESC, service_raw ASC NULLS LAST, code ASC NULLS LAST, loc ASC NULLS LAST LIMIT 500),
svc AS (
  SELECT service_raw, CASE service_raw WHEN 'AmazonEC2' THEN 'EC2' WHEN 'AmazonVPC' THEN 'VPC' WHEN 'AmazonRDS' THEN 'RDS'
    WHEN 'AmazonS3' THEN 'S3' WHEN 'AWSGlue' THEN 'Glue' WHEN 'awskms' THEN 'KMS'
    WHEN 'AWSSecretsManager' THEN 'SecretsManager' WHEN 'AmazonRoute53' THEN 'Route53'
    WHEN 'AmazonCloudWatch' THEN 'CloudWatch' WHEN 'AmazonAthena' THEN 'Athena' WHEN 'AmazonECR' THEN 'ECR'
    ELSE service_raw END AS service, COALESCE(code, service_raw) AS product_code,
         CASE WHEN loc IS NULL OR loc = '' THEN 'NoRegion' ELSE loc END AS region,
         CAST(s AS DECIMAL(38,10)) AS total_cost
  FROM t WHERE s > 0)
SELECT * FROM svc
