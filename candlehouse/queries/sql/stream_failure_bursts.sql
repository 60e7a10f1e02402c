WITH failures AS (
    SELECT *, coalesce(fetched_at > lag(fetched_at) OVER in_time + INTERVAL 10 MINUTES, true) AS opens
    FROM (SELECT DISTINCT * FROM {{responses}} WHERE status IS DISTINCT FROM 200)
    WINDOW in_time AS (PARTITION BY feed ORDER BY fetched_at)
)
SELECT feed, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures,
       count(DISTINCT request_symbol) AS symbols
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY feed ORDER BY fetched_at) AS burst FROM failures)
GROUP BY feed, burst
