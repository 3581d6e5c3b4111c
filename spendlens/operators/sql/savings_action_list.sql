WITH snap AS (SELECT * FROM recommendations WHERE date = (SELECT MAX(date) FROM recommendations)),
parsed AS (
  SELECT *,
         CASE WHEN regexp_matches(last_refresh_timestamp,
                                  '^[A-Za-z]{{3}}\s+[A-Za-z]{{3}}\s+\d{{1,2}}\s+\d{{2}}:\d{{2}}:\d{{2}}\s+UTC\s+\d{{4}}$')
              THEN try_strptime(regexp_replace(last_refresh_timestamp, '\s+', ' ', 'g'), '%a %b %d %H:%M:%S UTC %Y')
         END AS last_refresh
  FROM snap),
priced AS (
  SELECT *, CAST(COALESCE(TRY_CAST(trim(CASE WHEN COALESCE(trim(estimated_monthly_savings_after_discount), '') = ''
                                             THEN estimated_monthly_savings_before_discount
                                             ELSE estimated_monthly_savings_after_discount END) AS DECIMAL(38,10)), 0) AS DOUBLE) AS savings
  FROM parsed),
latest AS (
  SELECT *, NULLIF(lower(trim(CASE WHEN resource_arn IS NULL THEN NULL
    WHEN strpos(resource_arn, '/') > 0 THEN COALESCE(NULLIF(regexp_extract(resource_arn, '[^/]*$'), ''), resource_arn)
    WHEN strpos(resource_arn, ':') > 0 THEN COALESCE(NULLIF(regexp_extract(resource_arn, '[^:]*$'), ''), resource_arn)
    ELSE resource_arn END)), '') AS k FROM priced
  QUALIFY ROW_NUMBER() OVER (PARTITION BY recommendation_id
                             ORDER BY last_refresh DESC NULLS LAST, savings DESC, resource_arn ASC NULLS LAST) = 1),
u AS (
  SELECT NULLIF(lower(trim(CASE WHEN line_item_resource_id IS NULL THEN NULL
    WHEN strpos(line_item_resource_id, '/') > 0 THEN COALESCE(NULLIF(regexp_extract(line_item_resource_id, '[^/]*$'), ''), line_item_resource_id)
    WHEN strpos(line_item_resource_id, ':') > 0 THEN COALESCE(NULLIF(regexp_extract(line_item_resource_id, '[^:]*$'), ''), line_item_resource_id)
    ELSE line_item_resource_id END)), '') AS k, COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c,
         COALESCE(NULLIF(trim(resource_tags['user_owner']), ''), NULLIF(trim(resource_tags['user_name']), ''),
                  NULLIF(trim(resource_tags['user:Owner']), ''), NULLIF(trim(resource_tags['user:owner']), '')) AS owner,
         NULLIF(trim(resource_tags['user:Project']), '') AS project
  FROM billing
  WHERE CAST(timezone('UTC', line_item_usage_start_date) AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
    AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount')),
billed AS (SELECT k, CAST(SUM(c) AS DECIMAL(38,10)) AS billed_cost FROM u WHERE k IS NOT NULL GROUP BY k),
owners AS (SELECT k, owner FROM u WHERE owner IS NOT NULL GROUP BY k, owner
           QUALIFY ROW_NUMBER() OVER (PARTITION BY k ORDER BY SUM(c) DESC, owner) = 1),
projects AS (SELECT k, project FROM u WHERE project IS NOT NULL GROUP BY k, project
             QUALIFY ROW_NUMBER() OVER (PARTITION BY k ORDER BY SUM(c) DESC, project) = 1)
SELECT recommendation_id, resource_arn, savings, billed_cost, owner, project
FROM latest LEFT JOIN billed USING (k) LEFT JOIN owners USING (k) LEFT JOIN projects USING (k)
