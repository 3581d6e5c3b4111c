WITH snap AS (SELECT * FROM recommendations WHERE date = (SELECT MAX(date) FROM recommendations)),
parsed AS (
  SELECT *,
         CASE WHEN regexp_matches(last_refresh_timestamp,
                                  '^[A-Za-z]{{3}}\s+[A-Za-z]{{3}}\s+\d{{1,2}}\s+\d{{2}}:\d{{2}}:\d{{2}}\s+UTC\s+\d{{4}}$')
              THEN try_strptime(regexp_replace(last_refresh_timestamp, '\s+', ' ', 'g'), '%a %b %d %H:%M:%S UTC %Y')
         END AS last_refresh
  FROM snap),
latest AS (SELECT * FROM parsed
           QUALIFY ROW_NUMBER() OVER (PARTITION BY recommendation_id ORDER BY last_refresh DESC NULLS LAST) = 1)
SELECT recommendation_id, CASE WHEN strpos(lower(recommendation_source), 'compute') > 0 OR strpos(lower(recommendation_source), 'optimizer') > 0
              THEN 'Compute Optimizer'
            WHEN strpos(lower(recommendation_source), 'billing') > 0 OR strpos(lower(recommendation_source), 'cost') > 0
              OR strpos(lower(recommendation_source), 'management') > 0 THEN 'Billing & Cost Management'
            WHEN strpos(lower(action_type), 'ec2') > 0 OR strpos(lower(action_type), 'instance') > 0
              OR strpos(lower(action_type), 'migrate') > 0 OR strpos(lower(action_type), 'graviton') > 0
              OR strpos(lower(action_type), 'rightsizing') > 0 OR strpos(lower(action_type), 'compute') > 0
              THEN 'Compute Optimizer'
            WHEN strpos(lower(action_type), 'ebs') > 0 OR strpos(lower(action_type), 'volume') > 0
              OR strpos(lower(action_type), 'delete') > 0 OR strpos(lower(action_type), 'reserved') > 0
              OR strpos(lower(action_type), 'purchase') > 0 OR strpos(lower(action_type), 'savings') > 0
              OR strpos(lower(action_type), 'cost') > 0 THEN 'Billing & Cost Management'
            ELSE 'Other' END AS category FROM latest
