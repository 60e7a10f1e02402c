WITH days AS (
    SELECT *, CASE WHEN close_price > open_price THEN 'bullish'
                   WHEN close_price < open_price THEN 'bearish' END AS direction
    FROM fact_stock_prices_daily
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY date_id)
              - row_number() OVER (PARTITION BY stock_id, direction ORDER BY date_id) AS run
    FROM days
)
SELECT stock_id, min(date_id) AS from_date_id, max(date_id) AS to_date_id, direction, count(*)::INT AS days,
       (arg_max(close_price, date_id) - arg_min(open_price, date_id))
           / nullif(arg_min(open_price, date_id), 0) * 100 AS change_pct
FROM runs
WHERE direction IS NOT NULL
GROUP BY stock_id, direction, run
