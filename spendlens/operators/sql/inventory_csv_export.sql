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
                                           sample_creator_username ASC NULLS FIRST, sample_creator_ip ASC NULLS FIRST) = 1),
dm AS (
  SELECT lower(trim(resource_short)) AS k, * FROM deletion_map
  UNION ALL SELECT lower(trim(resource_arn)) AS k, * FROM deletion_map),
dbest AS (
  SELECT * FROM dm WHERE k IS NOT NULL AND k <> ''
  QUALIFY ROW_NUMBER() OVER (PARTITION BY k ORDER BY last_delete DESC NULLS LAST, sample_deleter_arn ASC NULLS LAST,
                                           sample_deleter_username ASC NULLS FIRST, sample_deleter_ip ASC NULLS FIRST) = 1),
inv AS (
  SELECT account_id, resource_id, product_code, COALESCE(location, 'unknown') AS region, cost, usage_types,
         first_seen, last_seen, cbest.first_create AS created_at,
         replace(COALESCE(NULLIF(trim(cbest.sample_creator_username), ''), CASE WHEN strpos(cbest.sample_creator_arn, '/') > 0 THEN regexp_extract(cbest.sample_creator_arn, '[^/]*$') ELSE regexp_extract(cbest.sample_creator_arn, '[^:]*$') END), chr(10), ' ') AS created_by,
         dbest.last_delete AS deleted_at,
         replace(COALESCE(NULLIF(trim(dbest.sample_deleter_username), ''), CASE WHEN strpos(dbest.sample_deleter_arn, '/') > 0 THEN regexp_extract(dbest.sample_deleter_arn, '[^/]*$') ELSE regexp_extract(dbest.sample_deleter_arn, '[^:]*$') END), chr(10), ' ') AS deleted_by,
         CASE WHEN dbest.last_delete IS NOT NULL THEN 'terminated'
              WHEN last_seen < DATE '{as_of}' - 1 THEN 'likely_terminated' ELSE 'running' END AS status,
         COALESCE(owner_tag, replace(COALESCE(NULLIF(trim(cbest.sample_creator_username), ''), CASE WHEN strpos(cbest.sample_creator_arn, '/') > 0 THEN regexp_extract(cbest.sample_creator_arn, '[^/]*$') ELSE regexp_extract(cbest.sample_creator_arn, '[^:]*$') END), chr(10), ' '), 'Unknown') AS owner,
         COALESCE(project_tag, 'Unassigned') AS project
  FROM rc LEFT JOIN cbest ON cbest.k = lower(trim(rc.resource_id))
          LEFT JOIN dbest ON dbest.k = lower(trim(rc.resource_id)))
SELECT COALESCE(account_id, '') AS account_id, COALESCE(resource_id, '') AS resource_id,
       COALESCE(regexp_extract(resource_id, '[^/:]*$'), '') AS name,
       COALESCE(CASE WHEN trim(regexp_extract(resource_id, '[^/:]*$')) LIKE 'i-%' THEN 'EC2 Instance' WHEN trim(regexp_extract(resource_id, '[^/:]*$')) LIKE 'vol-%' THEN 'Volume'
            WHEN trim(regexp_extract(resource_id, '[^/:]*$')) LIKE 'snap-%' THEN 'Snapshot' WHEN trim(regexp_extract(resource_id, '[^/:]*$')) LIKE 'nat-%' THEN 'NAT Gateway'
            WHEN trim(regexp_extract(resource_id, '[^/:]*$')) LIKE 'eni-%' THEN 'Network Interface' ELSE product_code END, '') AS type,
       COALESCE(region, '') AS region, COALESCE(owner, '') AS owner, COALESCE(project, '') AS project, COALESCE(status, '') AS status,
       COALESCE(strftime(last_seen, '%Y-%m-%d'), '') AS last_seen, COALESCE(strftime(first_seen, '%Y-%m-%d'), '') AS first_seen,
       COALESCE(strftime(timezone('UTC', created_at), '%Y-%m-%dT%H:%M:%S.%gZ'), '') AS created_at, COALESCE(created_by, '') AS created_by,
       COALESCE(strftime(timezone('UTC', deleted_at), '%Y-%m-%dT%H:%M:%S.%gZ'), '') AS deleted_at, COALESCE(deleted_by, '') AS deleted_by,
       CAST(cost AS VARCHAR) AS cost,
       COALESCE(usage_types, '') AS usage_types
FROM inv
