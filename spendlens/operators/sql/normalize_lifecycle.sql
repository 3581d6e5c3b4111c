SELECT 'create' AS kind, NULLIF(trim(resource_short), '') AS resource_short,
       NULLIF(trim(resource_arn), '') AS resource_arn, first_create AS event_time,
       replace(COALESCE(NULLIF(trim(sample_creator_username), ''), CASE WHEN strpos(sample_creator_arn, '/') > 0 THEN regexp_extract(sample_creator_arn, '[^/]*$') ELSE regexp_extract(sample_creator_arn, '[^:]*$') END), chr(10), ' ') AS actor, sample_creator_arn AS actor_arn,
       sample_creator_ip AS ip
FROM creation_map
UNION ALL
SELECT 'delete', NULLIF(trim(resource_short), ''), NULLIF(trim(resource_arn), ''), last_delete,
       replace(COALESCE(NULLIF(trim(sample_deleter_username), ''), CASE WHEN strpos(sample_deleter_arn, '/') > 0 THEN regexp_extract(sample_deleter_arn, '[^/]*$') ELSE regexp_extract(sample_deleter_arn, '[^:]*$') END), chr(10), ' '), sample_deleter_arn, sample_deleter_ip
FROM deletion_map
