WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
rc AS (
  SELECT line_item_usage_account_id AS account_id, line_item_resource_id AS resource_id,
         line_item_product_code AS product_code, product_location AS location, CAST(SUM(c) AS DECIMAL(38,10)) AS cost,
         MAX(resource_tags['user:Owner']) AS owner_tag, MAX(resource_tags['user:Project']) AS project_tag,
         array_to_string(list_sort(list_distinct(list(COALESCE(line_item_usage_type, 'Unknown')))), ', ') AS usage_types,
         MIN(usage_date) AS first_seen, MAX(usage_date) AS last_seen
  FROM b
  WHERE usage_date BETWEEN DATE '{start}' AND DATE '{end}' AND NULLIF(trim(line_item_resource_id), '') IS NOT NULL
    AND (line_item_product_code = 'AmazonEC2'
         OR lower(CASE line_item_product_code WHEN 'AmazonEC2' THEN 'EC2' WHEN 'AmazonS3' THEN 'S3'
                  WHEN 'AmazonRDS' THEN 'RDS' WHEN 'AmazonVPC' THEN 'VPC' WHEN 'AmazonCloudWatch' THEN 'CloudWatch' END)
            = lower('AmazonEC2'))
  GROUP BY ALL),
dm AS (
  SELECT lower(trim(resource_short)) AS k, * FROM deletion_map
  UNION ALL SELECT lower(trim(resource_arn)) AS k, * FROM deletion_map),
dbest AS (
  SELECT * FROM dm WHERE k IS NOT NULL AND k <> ''
  QUALIFY ROW_NUMBER() OVER (PARTITION BY k ORDER BY last_delete DESC NULLS LAST, sample_deleter_arn ASC NULLS LAST,
                                           sample_deleter_username ASC NULLS FIRST, sample_deleter_ip ASC NULLS FIRST) = 1)
SELECT account_id, resource_id, product_code, location, last_delete AS deleted_at,
       replace(COALESCE(NULLIF(trim(sample_deleter_username), ''), CASE WHEN strpos(sample_deleter_arn, '/') > 0 THEN regexp_extract(sample_deleter_arn, '[^/]*$') ELSE regexp_extract(sample_deleter_arn, '[^:]*$') END), chr(10), ' ') AS deleted_by, sample_deleter_ip AS deleted_ip
FROM rc LEFT JOIN dbest ON dbest.k = lower(trim(rc.resource_id))
