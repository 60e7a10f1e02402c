SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
       count(*) FILTER (entries > 0) AS with_bars,
       count(*) FILTER (body IS NOT NULL AND entries = 0) AS without_bars,
       count(*) FILTER (body IS NULL) AS not_json,
       count(*) FILTER (status IS DISTINCT FROM 200) AS bad_status
FROM (SELECT *, coalesce(len(json_keys(body, '$."Time Series (Daily)"')), 0) AS entries FROM {{judged_responses}})
WHERE feed = 'series'
GROUP BY ALL
