WITH flagged AS (
    SELECT *, [name, sector, industry, exchange] IS DISTINCT FROM lag([name, sector, industry, exchange])
              OVER (PARTITION BY symbol ORDER BY fetched_at, response_id) AS changed
    FROM {{readable_overviews}}
), numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY symbol ORDER BY fetched_at, response_id))::INT AS version
    FROM flagged
)
SELECT symbol, version, name, sector, industry, exchange, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY symbol ORDER BY version) AS valid_to, count(*) AS responses
FROM numbered
GROUP BY symbol, version, name, sector, industry, exchange
