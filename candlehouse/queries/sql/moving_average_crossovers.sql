WITH averages AS (
    SELECT stock_id, date_id, avg(close_price) OVER (history ROWS 6 PRECEDING) AS fast_avg,
           avg(close_price) OVER (history ROWS 29 PRECEDING) AS slow_avg
    FROM fact_stock_prices_daily
    WHERE close_price > 0
    WINDOW history AS (PARTITION BY stock_id ORDER BY date_id)
    QUALIFY row_number() OVER history >= 30
)
SELECT stock_id, date_id, if(fast_avg > slow_avg, 'up', 'down') AS direction, fast_avg, slow_avg
FROM averages
WHERE abs(fast_avg - slow_avg) > 1e-9 * slow_avg
QUALIFY direction <> lag(direction) OVER (PARTITION BY stock_id ORDER BY date_id)
