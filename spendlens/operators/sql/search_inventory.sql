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
         CASE WHEN dbest.last_delete IS NOT NULL THEN 'terminated'
              WHEN last_seen < DATE '{as_of}' - 1 THEN 'likely_terminated' ELSE 'running' END AS status,
         COALESCE(owner_tag, replace(COALESCE(NULLIF(trim(cbest.sample_creator_username), ''), CASE WHEN strpos(cbest.sample_creator_arn, '/') > 0 THEN regexp_extract(cbest.sample_creator_arn, '[^/]*$') ELSE regexp_extract(cbest.sample_creator_arn, '[^:]*$') END), chr(10), ' '), 'Unknown') AS owner,
         COALESCE(project_tag, 'Unassigned') AS project
  FROM rc LEFT JOIN cbest ON cbest.k = lower(trim(rc.resource_id))
          LEFT JOIN dbest ON dbest.k = lower(trim(rc.resource_id))),
ci AS (SELECT CASE WHEN resource_id IS NULL THEN NULL
    WHEN strpos(resource_id, '/') > 0 THEN COALESCE(NULLIF(regexp_extract(resource_id, '[^/]*$'), ''), resource_id)
    WHEN strpos(resource_id, ':') > 0 THEN COALESCE(NULLIF(regexp_extract(resource_id, '[^:]*$'), ''), resource_id)
    ELSE resource_id END AS canonical_id, * FROM inv),
lead AS (SELECT * FROM ci QUALIFY ROW_NUMBER() OVER (PARTITION BY canonical_id ORDER BY cost DESC, resource_id ASC) = 1),
agg AS (
  SELECT canonical_id, CAST(ROUND(SUM(cost), 6) AS DECIMAL(38,6)) AS cost,
         MAX(CASE status WHEN 'terminated' THEN 2 WHEN 'likely_terminated' THEN 1 ELSE 0 END) AS st,
         COUNT(*) AS member_count, MAX(last_seen) AS last_seen
  FROM ci GROUP BY canonical_id),
merged AS (SELECT agg.canonical_id, lead.account_id, lead.region, agg.cost,
       CASE st WHEN 2 THEN 'terminated' WHEN 1 THEN 'likely_terminated' ELSE 'Active' END AS status,
       lead.owner, lead.project, lead.first_seen, agg.last_seen, agg.member_count
FROM agg JOIN lead USING (canonical_id))
SELECT canonical_id, account_id, region, cost, status, owner, project FROM merged
WHERE strpos(lower(canonical_id), 'team') > 0 OR strpos(lower(owner), 'team') > 0
