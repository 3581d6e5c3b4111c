WITH r AS (SELECT identity_line_item_id, COALESCE(NULLIF(trim(line_item_resource_id), ''), identity_line_item_id) AS resource_key, line_item_resource_id AS resource_id FROM billing)
SELECT identity_line_item_id, resource_key, regexp_extract(resource_key, '[^/]*$') AS short_id, CASE WHEN resource_id IS NULL THEN NULL
    WHEN strpos(resource_id, '/') > 0 THEN COALESCE(NULLIF(regexp_extract(resource_id, '[^/]*$'), ''), resource_id)
    WHEN strpos(resource_id, ':') > 0 THEN COALESCE(NULLIF(regexp_extract(resource_id, '[^:]*$'), ''), resource_id)
    ELSE resource_id END AS canonical_id
FROM r
