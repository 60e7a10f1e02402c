WITH tails AS (
    SELECT stock_id, count(*) AS observations, list(return_pct ORDER BY return_pct)[1:(count(*) + 19) // 20] AS tail
    FROM {{positive_returns}}
    GROUP BY stock_id
    HAVING count(*) >= 20
)
SELECT stock_id, observations, tail[-1] AS var_95, list_avg(tail) AS expected_shortfall_95, tail[1] AS worst_return
FROM tails
