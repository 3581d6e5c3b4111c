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
body AS (SELECT recommendation_id,
                regexp_replace(regexp_replace(trim(tags), '^\{{', ''), '\}}$', '') AS b
         FROM latest WHERE tags IS NOT NULL),
marked AS (SELECT recommendation_id, regexp_replace(b, ',\s*([^=,]+=)', chr(1) || '\1', 'g') AS m FROM body),
pieces AS (SELECT recommendation_id, unnest(string_split(m, chr(1))) AS pair,
                  unnest(generate_series(1, len(string_split(m, chr(1))))) AS pos
           FROM marked),
kv AS (SELECT recommendation_id, pos, trim(substr(pair, 1, strpos(pair, '=') - 1)) AS tag_key,
              trim(substr(pair, strpos(pair, '=') + 1)) AS tag_value
       FROM pieces WHERE strpos(pair, '=') > 0)
SELECT recommendation_id, tag_key, arg_max(tag_value, pos) AS tag_value FROM kv WHERE tag_key <> ''
GROUP BY recommendation_id, tag_key
