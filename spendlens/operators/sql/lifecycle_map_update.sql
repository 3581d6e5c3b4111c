WITH named AS (
  SELECT lower(eventname) AS n, resource_short, resource_arn, eventtime_parsed AS t, useridentity_arn AS actor, sourceipaddress AS ip
  FROM audit_events WHERE year || '-' || month || '-' || day >= '2025-12-01' AND lower(eventname) NOT LIKE '%tags%'),
events AS (
  SELECT 'create' AS kind, FALSE AS old, * EXCLUDE n FROM named WHERE n LIKE '%create%' OR n LIKE '%launch%' OR n LIKE '%run%'
  UNION ALL
  SELECT 'delete', FALSE, * EXCLUDE n FROM named WHERE n LIKE '%delete%' OR n LIKE '%terminate%' OR n LIKE '%remove%'
  UNION ALL
  SELECT 'create', TRUE, resource_short, resource_arn, first_create, sample_creator_arn, sample_creator_ip FROM creation_map
  UNION ALL
  SELECT 'delete', TRUE, resource_short, resource_arn, last_delete, sample_deleter_arn, sample_deleter_ip FROM deletion_map),
keyed AS (
  SELECT *, lower(COALESCE(NULLIF(trim(resource_short), ''),
                           CASE WHEN strpos(resource_arn, '/') > 0 THEN regexp_extract(trim(resource_arn), '[^/]*$')
                                ELSE regexp_extract(trim(resource_arn), '[^:]*$') END)) AS resource_key
  FROM events WHERE t IS NOT NULL),
kept AS (SELECT *, CASE kind WHEN 'create' THEN epoch_us(t) ELSE -epoch_us(t) END AS o FROM keyed WHERE trim(resource_key) <> ''),
best AS (
  SELECT *, MIN(CASE WHEN old THEN o END) OVER (PARTITION BY kind, resource_key) AS before FROM kept
  QUALIFY ROW_NUMBER() OVER (PARTITION BY kind, resource_key ORDER BY o, actor ASC NULLS LAST, ip ASC NULLS LAST) = 1)
SELECT kind, resource_key, t AS event_time, actor AS actor_arn, ip AS source_ip, before IS DISTINCT FROM o AS changed FROM best
