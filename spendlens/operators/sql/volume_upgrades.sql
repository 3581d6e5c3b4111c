WITH snap AS (SELECT * FROM recommendations WHERE date = (SELECT MAX(date) FROM recommendations)),
parsed AS (
  SELECT *,
         CASE WHEN regexp_matches(last_refresh_timestamp,
                                  '^[A-Za-z]{{3}}\s+[A-Za-z]{{3}}\s+\d{{1,2}}\s+\d{{2}}:\d{{2}}:\d{{2}}\s+UTC\s+\d{{4}}$')
              THEN try_strptime(regexp_replace(last_refresh_timestamp, '\s+', ' ', 'g'), '%a %b %d %H:%M:%S UTC %Y')
         END AS last_refresh
  FROM snap),
latest AS (SELECT * FROM parsed
           QUALIFY ROW_NUMBER() OVER (PARTITION BY recommendation_id ORDER BY last_refresh DESC NULLS LAST) = 1),
v AS (SELECT recommendation_id,
             COALESCE(json_extract_string(TRY_CAST(recommended_resource_details AS JSON), '$.ebsVolume.configuration.storage.type'),
                      json_extract_string(TRY_CAST(recommended_resource_details AS JSON), '$.volume.configuration.storage.type'))
               AS storage_type
      FROM latest)
SELECT recommendation_id, storage_type, CASE WHEN strpos(storage_type, 'gp2') > 0 THEN 'gp3' END AS upgrade,
       COALESCE(strpos(storage_type, 'gp2') > 0, FALSE) AS has_upgrade
FROM v
