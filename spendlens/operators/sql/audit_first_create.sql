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
m AS (
  SELECT ids.id, ev.* FROM ids JOIN ev
    ON lower(ev.resource_arn) = lower(ids.id) OR lower(ev.resource_short) = lower(ids.id)),
firsts AS (SELECT id, MIN(CASE WHEN (strpos(lower(eventname), 'create') > 0 OR strpos(lower(eventname), 'launch') > 0 OR strpos(lower(eventname), 'run') > 0 OR strpos(lower(eventname), 'start') > 0) THEN eventtime_parsed END) AS t
           FROM m GROUP BY id),
who AS (SELECT id, useridentity_arn, sourceipaddress FROM m WHERE (strpos(lower(eventname), 'create') > 0)
        QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY eventtime_parsed ASC NULLS LAST,
                                   useridentity_arn ASC NULLS LAST, sourceipaddress ASC NULLS FIRST) = 1)
SELECT firsts.id AS resource_id, t AS first_create, who.useridentity_arn AS creator_arn,
       who.sourceipaddress AS creator_ip
FROM firsts LEFT JOIN who USING (id)
