WITH snap AS (SELECT * FROM recommendations),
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
seen AS (
  SELECT *, NULLIF(lower(trim(CASE WHEN resource_arn IS NULL THEN NULL
    WHEN strpos(resource_arn, '/') > 0 THEN COALESCE(NULLIF(regexp_extract(resource_arn, '[^/]*$'), ''), resource_arn)
    WHEN strpos(resource_arn, ':') > 0 THEN COALESCE(NULLIF(regexp_extract(resource_arn, '[^:]*$'), ''), resource_arn)
    ELSE resource_arn END)), '') AS k FROM priced
  QUALIFY ROW_NUMBER() OVER (PARTITION BY recommendation_id, date
                             ORDER BY last_refresh DESC NULLS LAST, savings DESC, account_id ASC NULLS LAST, action_type ASC NULLS LAST,
                                      resource_arn ASC NULLS LAST) = 1),
gone AS (
  SELECT *, (SELECT MIN(r.date) FROM recommendations r WHERE r.date > l.date) AS gone_date
  FROM (SELECT * FROM seen QUALIFY ROW_NUMBER() OVER (PARTITION BY recommendation_id ORDER BY date DESC) = 1) l
  WHERE date < (SELECT MAX(date) FROM recommendations)),
u AS (
  SELECT NULLIF(lower(trim(CASE WHEN line_item_resource_id IS NULL THEN NULL
    WHEN strpos(line_item_resource_id, '/') > 0 THEN COALESCE(NULLIF(regexp_extract(line_item_resource_id, '[^/]*$'), ''), line_item_resource_id)
    WHEN strpos(line_item_resource_id, ':') > 0 THEN COALESCE(NULLIF(regexp_extract(line_item_resource_id, '[^:]*$'), ''), line_item_resource_id)
    ELSE line_item_resource_id END)), '') AS k, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS d, COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing WHERE line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount')),
costs AS (
  SELECT recommendation_id, COALESCE(SUM(c) FILTER (d BETWEEN CAST(date AS DATE) - 6 AND CAST(date AS DATE)), 0) AS b,
         COALESCE(SUM(c) FILTER (d BETWEEN CAST(gone_date AS DATE) AND CAST(gone_date AS DATE) + 6), 0) AS a
  FROM gone JOIN u USING (k) GROUP BY recommendation_id)
SELECT recommendation_id, resource_arn, date AS last_date, gone_date, savings AS promised_savings, CAST(b AS DECIMAL(38,10)) AS cost_before,
       CAST(a AS DECIMAL(38,10)) AS cost_after, CAST(b - a AS DOUBLE) * 30 / 7 AS realised_savings
FROM gone LEFT JOIN costs USING (recommendation_id)
