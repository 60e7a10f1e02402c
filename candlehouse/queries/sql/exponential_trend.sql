WITH averages AS (
    SELECT stock_id, date_id,
           list_reduce(list(close_price) OVER history, lambda e, x: e + 2 / 13 * (x - e)) AS ema_12,
           list_reduce(list(close_price) OVER history, lambda e, x: e + 2 / 27 * (x - e)) AS ema_26
    FROM fact_stock_prices_daily
    WHERE close_price > 0
    WINDOW history AS (PARTITION BY stock_id ORDER BY date_id)
)
SELECT *, ema_12 - ema_26 AS macd,
       list_reduce(list(ema_12 - ema_26) OVER history, lambda e, x: e + 2 / 10 * (x - e)) AS macd_signal
FROM averages
WINDOW history AS (PARTITION BY stock_id ORDER BY date_id)
