WITH r AS (
  SELECT *, COALESCE(NULLIF(trim(account_name), ''), account_id) AS label,
         CASE WHEN estimated_monthly_savings_after_discount IS NULL OR estimated_monthly_savings_after_discount = ''
              THEN estimated_monthly_savings_before_discount ELSE estimated_monthly_savings_after_discount END AS sv
  FROM recommendations),
t AS (
  SELECT *, concat_ws(' · ', NULLIF(current_resource_type, ''),
                      CASE WHEN NULLIF(recommended_resource_type, '') IS NOT NULL
                                AND recommended_resource_type IS DISTINCT FROM current_resource_type
                           THEN '→ ' || recommended_resource_type END,
                      NULLIF(resource_arn, ''), '(' || NULLIF(label, '') || ')') AS ttl
  FROM r)
SELECT recommendation_id, date, CAST(COALESCE(TRY_CAST(trim(sv) AS DECIMAL(38,10)), 0) AS DOUBLE) AS savings,
       CASE WHEN lower(implementation_effort) = 'medium' THEN 'medium'
            WHEN lower(implementation_effort) IN ('high', 'veryhigh') THEN 'high' ELSE 'low' END AS severity,
       label AS account_label, CASE WHEN ttl = '' THEN recommendation_id ELSE ttl END AS title,
       concat_ws(' · ', NULLIF(recommendation_source, ''), NULLIF(region, '')) AS description,
       COALESCE(NULLIF(last_refresh_timestamp, ''), date) AS last_activity,
       COALESCE(restart_needed = 'true', FALSE) AS restart_needed,
       COALESCE(rollback_possible = 'true', FALSE) AS rollback_possible
FROM t
