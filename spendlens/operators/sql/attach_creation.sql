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
cm AS (
  SELECT lower(trim(resource_short)) AS k, * FROM creation_map
  UNION ALL SELECT lower(trim(resource_arn)) AS k, * FROM creation_map),
cbest AS (
  SELECT * FROM cm WHERE k IS NOT NULL AND k <> ''
  QUALIFY ROW_NUMBER() OVER (PARTITION BY k ORDER BY first_create ASC NULLS LAST, sample_creator_arn ASC NULLS LAST,
                                           sample_creator_username ASC NULLS FIRST, sample_creator_ip ASC NULLS FIRST) = 1)
SELECT account_id, resource_id, product_code, location, first_create AS created_at,
       replace(COALESCE(NULLIF(trim(sample_creator_username), ''), CASE WHEN strpos(sample_creator_arn, '/') > 0 THEN regexp_extract(sample_creator_arn, '[^/]*$') ELSE regexp_extract(sample_creator_arn, '[^:]*$') END), chr(10), ' ') AS created_by, sample_creator_ip AS created_ip
FROM rc LEFT JOIN cbest ON cbest.k = lower(trim(rc.resource_id))
