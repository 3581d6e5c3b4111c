WITH deleted AS (
  SELECT lower(COALESCE(NULLIF(trim(resource_short), ''),
                        CASE WHEN strpos(resource_arn, '/') > 0 THEN regexp_extract(trim(resource_arn), '[^/]*$')
                             ELSE regexp_extract(trim(resource_arn), '[^:]*$') END)) AS resource_key,
         last_delete AS deleted_at, sample_deleter_arn AS deleter_arn
  FROM deletion_map WHERE last_delete IS NOT NULL),
latest AS (
  SELECT * FROM deleted WHERE trim(resource_key) <> ''
  QUALIFY ROW_NUMBER() OVER (PARTITION BY resource_key ORDER BY deleted_at DESC, deleter_arn ASC NULLS LAST) = 1),
charges AS (
  SELECT line_item_usage_account_id AS account_id,
         lower(CASE WHEN strpos(trim(line_item_resource_id), '/') > 0 THEN COALESCE(NULLIF(regexp_extract(trim(line_item_resource_id), '[^/]*$'), ''), trim(line_item_resource_id))
               WHEN strpos(trim(line_item_resource_id), ':') > 0 THEN COALESCE(NULLIF(regexp_extract(trim(line_item_resource_id), '[^:]*$'), ''), trim(line_item_resource_id)) ELSE NULLIF(trim(line_item_resource_id), '') END) AS resource_key,
         line_item_usage_start_date AS t, COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing WHERE line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount'))
SELECT account_id, resource_key, deleted_at, deleter_arn, CAST(SUM(c) AS DECIMAL(38,10)) AS late_cost, COUNT(*) AS late_charges, MAX(t) AS last_charge
FROM charges JOIN latest USING (resource_key) WHERE t > deleted_at GROUP BY ALL
