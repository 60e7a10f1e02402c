-- Each distinct response with its body as JSON, if it is JSON, and its verdict.
SELECT *,
       CASE WHEN feed <> 'series' AND status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN body IS NULL THEN 'not_json'
            WHEN feed = 'overview' AND json_type(body, '$.Symbol') IS DISTINCT FROM 'VARCHAR' THEN 'no_symbol'
            WHEN feed = 'listing' AND json_type(body, '$[0]') IS DISTINCT FROM 'OBJECT' THEN 'no_listing'
            WHEN feed = 'overview'
                 AND (length(body ->> '$.Name') > 255 OR length(body ->> '$.Sector') > 100
                      OR length(body ->> '$.Industry') > 50 OR length(body ->> '$.Exchange') > 50) THEN 'too_long'
            WHEN feed = 'listing' AND length(body ->> '$[0].ipoDate') > 50 THEN 'too_long'
            ELSE 'accepted' END AS verdict
FROM (SELECT DISTINCT *, CASE WHEN json_valid(raw_json) THEN raw_json END AS body FROM {{responses}})
