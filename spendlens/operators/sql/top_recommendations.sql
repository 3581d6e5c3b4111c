WITH s AS (
  SELECT *, TRY_CAST(trim(estimated_monthly_savings_after_discount) AS DECIMAL(38,10)) AS sv
  FROM recommendations WHERE date = (SELECT MAX(date) FROM recommendations))
SELECT current_resource_type, current_resource_summary AS resource_id, CAST(ROUND(sv, 2) AS DOUBLE) AS monthly_savings,
       implementation_effort, recommended_resource_summary AS recommendation
FROM s ORDER BY sv DESC NULLS LAST, current_resource_summary ASC NULLS FIRST, recommended_resource_summary ASC NULLS FIRST
LIMIT 10
