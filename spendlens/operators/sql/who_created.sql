WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
ids AS (
  SELECT DISTINCT NULLIF(trim(line_item_resource_id), '') AS id FROM b
  WHERE usage_date BETWEEN DATE '{start}' AND DATE '{end}' AND NULLIF(trim(line_item_resource_id), '') IS NOT NULL)
SELECT resource_short, first_create, sample_creator_arn AS actor_arn, sample_creator_username AS actor_name,
       sample_creator_ip AS source_ip
FROM creation_map WHERE resource_short IN (SELECT id FROM ids)
