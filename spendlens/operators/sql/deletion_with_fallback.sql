WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
ids AS (
  SELECT DISTINCT NULLIF(trim(line_item_resource_id), '') AS id FROM b
  WHERE usage_date BETWEEN DATE '{start}' AND DATE '{end}' AND NULLIF(trim(line_item_resource_id), '') IS NOT NULL),
ev AS (
  SELECT * FROM audit_events
  WHERE (year || '-' || month || '-' || day) BETWEEN strftime(DATE '{as_of}' - 30, '%Y-%m-%d') AND '{as_of}'),
dmp AS (SELECT * FROM deletion_map
        WHERE (year || '-' || month || '-' || day) BETWEEN strftime(DATE '{as_of}' - 30, '%Y-%m-%d') AND '{as_of}'),
mk AS (SELECT lower(resource_short) AS k, * FROM dmp UNION ALL SELECT lower(resource_arn) AS k, * FROM dmp),
mbest AS (SELECT * FROM mk WHERE k IS NOT NULL AND k <> ''
          QUALIFY ROW_NUMBER() OVER (PARTITION BY k ORDER BY last_delete DESC NULLS LAST, sample_deleter_arn ASC NULLS LAST,
                                     sample_deleter_username ASC NULLS FIRST, sample_deleter_ip ASC NULLS FIRST) = 1),
hits AS (SELECT ids.id AS resource_id, mbest.last_delete AS deleted_at, mbest.sample_deleter_arn AS deleter_arn,
                mbest.sample_deleter_ip AS deleter_ip, 'map' AS source
         FROM ids JOIN mbest ON mbest.k = lower(ids.id)),
misses AS (SELECT id FROM ids WHERE id NOT IN (SELECT resource_id FROM hits)),
m AS (SELECT misses.id, ev.* FROM misses JOIN ev
        ON lower(ev.resource_arn) = lower(misses.id) OR lower(ev.resource_short) = lower(misses.id)),
firsts AS (SELECT id, MAX(CASE WHEN strpos(lower(eventname), 'delete') > 0 OR strpos(lower(eventname), 'terminate') > 0
                                   OR strpos(lower(eventname), 'remove') > 0
                              THEN eventtime_parsed END) AS t
           FROM m GROUP BY id),
who AS (SELECT id, useridentity_arn, sourceipaddress FROM m
        WHERE strpos(lower(eventname), 'delete') > 0 OR strpos(lower(eventname), 'terminate') > 0
        QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY eventtime_parsed DESC NULLS LAST,
                                   useridentity_arn ASC NULLS LAST, sourceipaddress ASC NULLS FIRST) = 1)
SELECT * FROM hits
UNION ALL
SELECT firsts.id, t, who.useridentity_arn, who.sourceipaddress, 'audit' FROM firsts LEFT JOIN who USING (id)
